SELECT start_day,
       count(*) FILTER (verdict = 'matching') AS matching,
       count(*) FILTER (verdict = 'differing') AS differing,
       count(*) FILTER (verdict = 'store_only') AS store_only,
       count(*) FILTER (verdict = 'log_only') AS log_only
FROM (
    SELECT left(start_time, 10) AS start_day, CASE
        WHEN c.id IS NULL THEN 'store_only'
        WHEN s.id IS NULL THEN 'log_only'
        WHEN list_transform([s.end_time, s.call_type, s.model, s.raw_messages, s.raw_response,
                             s.raw_metadata, s.raw_model_parameters], lambda v: coalesce(v, ''))
             = [c.end_time, c.call_type, c.model, c.raw_messages, c.raw_response,
                c.raw_metadata, c.raw_model_parameters] THEN 'matching'
        ELSE 'differing' END AS verdict
    FROM call_store AS s FULL JOIN logged_calls AS c USING (id, start_time)
)
GROUP BY start_day
