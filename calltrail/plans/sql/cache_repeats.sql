SELECT id, start_time, model, lag(id) OVER w AS previous_id,
       (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS gap_seconds, total_tokens
FROM logged_calls
WHERE started_at IS NOT NULL AND raw_messages NOT IN ('', 'None')
WINDOW w AS (PARTITION BY model, raw_messages, raw_model_parameters ORDER BY started_at, log_seq)
QUALIFY gap_seconds <= 3600
