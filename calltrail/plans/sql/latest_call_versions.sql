SELECT * EXCLUDE (folder)
FROM listed_lines
JOIN (
    SELECT max(log_seq) AS log_seq, count(*) AS log_rows, min(written_at) AS first_written_at
    FROM audit_logs GROUP BY id, start_time
) USING (log_seq)
