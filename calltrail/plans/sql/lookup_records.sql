SELECT lookup_id, id IS NOT NULL AS found, newest.* EXCLUDE (log_seq, written_at)
FROM record_lookups
LEFT JOIN (
    SELECT * FROM audit_logs QUALIFY log_seq = max(log_seq) OVER (PARTITION BY id)
) AS newest ON id = record_id
