SELECT log_seq, id, start_time, written_at, copies
FROM (
    SELECT * EXCLUDE (log_seq, written_at, year, month, day), min(log_seq) AS log_seq,
           arg_min(written_at, log_seq) AS written_at, count(*) AS copies
    FROM audit_logs
    GROUP BY ALL
)
