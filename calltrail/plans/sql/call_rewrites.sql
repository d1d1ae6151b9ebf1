WITH versions AS (
    SELECT log_seq, id, start_time, total_tokens, to_json(audit_logs) AS doc FROM audit_logs
), pairs AS (
    SELECT *, lag(log_seq) OVER w AS previous_seq, lag(doc) OVER w AS previous_doc,
           total_tokens - lag(total_tokens) OVER w AS token_change
    FROM versions
    WINDOW w AS (PARTITION BY id, start_time ORDER BY log_seq)
)
SELECT log_seq, id, start_time, previous_seq,
       list_sort(list_filter(json_keys(doc), lambda field:
           field NOT IN ('log_seq', 'written_at', 'year', 'month', 'day')
           AND (doc ->> field) IS DISTINCT FROM (previous_doc ->> field))) AS changed_columns,
       token_change
FROM pairs
WHERE previous_seq IS NOT NULL AND len(changed_columns) > 0
