SELECT start_day,
       row_number() OVER (PARTITION BY start_day ORDER BY tokens DESC, device_id)::INT AS place,
       device_id, calls, tokens AS total_tokens, tokens / nullif(day_tokens, 0) AS token_share
FROM (
    SELECT left(start_time, 10) AS start_day, device_id, count(*) AS calls,
           sum(total_tokens)::BIGINT AS tokens,
           sum(sum(total_tokens)) OVER (PARTITION BY start_day) AS day_tokens
    FROM logged_calls WHERE started_at IS NOT NULL
    GROUP BY start_day, device_id
)
WHERE device_id <> ''
QUALIFY place <= 10
