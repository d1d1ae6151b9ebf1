SELECT model_name, backend, calls,
       weight / nullif(sum(weight) OVER (PARTITION BY model_name), 0) AS expected_share,
       calls / nullif(sum(calls) OVER (PARTITION BY model_name), 0) AS actual_share
FROM (
    SELECT model_name, backend, weight, count(id) AS calls
    FROM (SELECT model_name, backend, sum(weight) AS weight FROM backend_routes GROUP BY ALL)
    LEFT JOIN (
        SELECT id, coalesce(model_name, called_name) AS model_name, model AS backend
        FROM keyed_calls LEFT JOIN model_aliases ON alias_name = called_name
    ) USING (model_name, backend)
    GROUP BY ALL
)
