WITH linked AS (
    SELECT *, coalesce(lag(finish_reason) OVER w = 'error'
                       AND started_at <= lag(started_at) OVER w + INTERVAL 660 SECOND, false) AS retry
    FROM logged_calls
    WHERE started_at IS NOT NULL AND session_id <> '' AND raw_messages NOT IN ('', 'None')
    WINDOW w AS (PARTITION BY session_id, raw_messages ORDER BY started_at, log_seq)
), numbered AS (
    SELECT *, count(*) FILTER (NOT retry)
                  OVER (PARTITION BY session_id, raw_messages ORDER BY started_at, log_seq) AS chain_no
    FROM linked
)
SELECT min(id) FILTER (NOT retry) AS id, min(start_time) FILTER (NOT retry) AS start_time,
       session_id, count(*) - 1 AS retries,
       last(finish_reason ORDER BY started_at, log_seq) <> 'error' AS recovered,
       count(DISTINCT model) > 1 AS switched_model, retries > 3 AS over_limit
FROM numbered
GROUP BY session_id, raw_messages, chain_no
HAVING retries > 0
