WITH paused AS (
    SELECT *, started_at - lag(started_at) OVER (PARTITION BY model ORDER BY started_at) AS pause
    FROM logged_calls WHERE failed AND started_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND)
                  OVER (PARTITION BY model ORDER BY started_at) AS incident
    FROM paused
)
SELECT model, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS failures,
       count(DISTINCT nullif(session_id, '')) AS sessions_hit
FROM numbered
GROUP BY model, incident
HAVING failures > 5
