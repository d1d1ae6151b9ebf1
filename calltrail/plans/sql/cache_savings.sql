WITH RECURSIVE ordered AS (
    SELECT model, started_at, total_tokens, first(log_seq) OVER w AS request,
           row_number() OVER w AS place
    FROM logged_calls
    WHERE started_at IS NOT NULL AND finish_reason <> 'error' AND raw_messages NOT IN ('', 'None')
    WINDOW w AS (PARTITION BY model, raw_messages, raw_model_parameters ORDER BY started_at, log_seq)
), walked AS (
    SELECT *, false AS hit, started_at AS cached_at FROM ordered WHERE place = 1
    UNION ALL
    SELECT o.*, o.started_at <= cached_at + INTERVAL 1 HOUR AS fresh,
           if(fresh, cached_at, o.started_at)
    FROM walked AS w JOIN ordered AS o ON o.request = w.request AND o.place = w.place + 1
)
SELECT model, count(*) AS calls, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS misses,
       sum(if(hit, total_tokens, 0))::BIGINT AS saved_tokens
FROM walked
GROUP BY model
