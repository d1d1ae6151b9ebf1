SELECT model, left(start_time, 16) AS start_minute, count(DISTINCT (id, start_time)) AS failures
FROM feed_writes
WHERE id <> '' AND started_at IS NOT NULL AND finish_reason IN ('max_tokens', 'error')
GROUP BY model, start_minute
HAVING failures > 5
