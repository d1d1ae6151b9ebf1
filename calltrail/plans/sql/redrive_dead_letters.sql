WITH named AS (
    SELECT written_at,
           json_extract(try_cast(try_cast(line AS JSON) ->> 'raw_record' AS JSON), '$.id.S') AS given
    FROM (
        SELECT written_at, unnest(string_split(body, chr(10))) AS line
        FROM bucket_objects WHERE starts_with(object_key, 'errors/')
    )
), counted AS (
    SELECT given ->> '$' AS id, count(*) AS error_lines, min(written_at) AS first_error_at
    FROM named WHERE json_type(given) = 'VARCHAR' AND id <> ''
    GROUP BY ALL
)
SELECT id, error_lines, first_error_at, count(call_store.start_time) AS store_items,
       count(*) FILTER (call_store.start_time <> '' AND logged.id IS NULL) AS recovered,
       CASE WHEN store_items = 0 THEN 'lost' WHEN recovered > 0 THEN 'recovered'
            ELSE 'nothing_to_do' END AS outcome
FROM counted
LEFT JOIN call_store USING (id)
LEFT JOIN (SELECT DISTINCT id, start_time FROM audit_logs) AS logged USING (id, start_time)
GROUP BY id, error_lines, first_error_at
