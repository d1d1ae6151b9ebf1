SELECT model, left(start_time, 16) AS start_minute, count(*) AS calls,
       count(*) FILTER (failed) AS failures, failures / calls AS failure_rate,
       count(DISTINCT nullif(device_id, '')) FILTER (failed) AS devices_hit
FROM logged_calls
WHERE started_at IS NOT NULL
GROUP BY model, start_minute
HAVING failures > 5
