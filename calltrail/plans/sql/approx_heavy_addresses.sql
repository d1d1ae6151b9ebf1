SELECT source_ip, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM audit_logs
WHERE source_ip <> ''
GROUP BY source_ip
QUALIFY estimated_rows * 100 >= total_rows
