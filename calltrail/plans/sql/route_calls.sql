SELECT DISTINCT ON (id, start_time)
       id, start_time, coalesce(a.model_name, called_name) AS served_name, route_id, provider
FROM keyed_calls
LEFT JOIN model_aliases AS a ON alias_name = called_name
LEFT JOIN backend_routes AS r
    ON r.model_name = coalesce(a.model_name, called_name) AND backend = model
ORDER BY route_id
