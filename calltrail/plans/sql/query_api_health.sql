SELECT date_trunc('hour', logged_at) AS log_hour, doc ->> 'route' AS route, count(*) AS requests,
       count(*) FILTER (numbers[1] BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (numbers[1] BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (numbers[2] > 10000) AS slow_requests,
       coalesce(sum(numbers[3]), 0)::BIGINT AS scanned_bytes,
       scanned_bytes / 1e12 * 5 AS scan_cost_usd
FROM (
    SELECT logged_at, try_cast(message AS JSON) AS doc,
           list_transform(json_extract(doc, ['status', 'latency_ms', 'scanned_bytes']),
               lambda given: try_cast(regexp_extract(given, '^-?\d+$') AS BIGINT)) AS numbers
    FROM (SELECT DISTINCT * FROM service_logs WHERE service = 'query-api')
)
WHERE json_type(doc, 'route') = 'VARCHAR' AND numbers[1] IS NOT NULL
GROUP BY log_hour, route
