-- The newest line of each call.
SELECT *, finish_reason IN ('max_tokens', 'error') AS failed
FROM timed_lines
QUALIFY log_seq = max(log_seq) OVER (PARTITION BY id, start_time)
