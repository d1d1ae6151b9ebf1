SELECT year, month,
       CASE WHEN try_cast(left(start_time, 10) AS DATE)::VARCHAR
                IS DISTINCT FROM left(start_time, 10) THEN 'undated'
            WHEN (year, month) <> (start_time[1:4], start_time[6:7]) THEN 'other_month' END AS reason,
       count(*) AS log_rows, max(log_seq) AS last_log_seq
FROM audit_logs
WHERE reason IS NOT NULL
GROUP BY ALL
