SELECT model_name, backend,
       (SELECT min(r.model_name) FROM backend_routes AS r WHERE r.backend = served.backend)
           AS fallback_name,
       calls, failures
FROM (
    SELECT coalesce(a.model_name, called_name) AS model_name, model AS backend,
           count(*) AS calls, count(*) FILTER (failed) AS failures
    FROM keyed_calls LEFT JOIN model_aliases AS a ON alias_name = called_name
    GROUP BY ALL
) AS served
ANTI JOIN backend_routes USING (model_name, backend)
WHERE backend <> '' AND model_name IN (SELECT model_name FROM model_routes)
