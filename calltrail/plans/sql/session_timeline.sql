SELECT session_id, row_number() OVER w AS step_no, id, start_time,
       (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS gap_seconds,
       prompt_tokens - lag(prompt_tokens) OVER w AS prompt_growth,
       (sum(total_tokens) OVER w)::BIGINT AS running_tokens
FROM logged_calls
WHERE session_id <> '' AND started_at IS NOT NULL
WINDOW w AS (PARTITION BY session_id ORDER BY started_at, log_seq)
