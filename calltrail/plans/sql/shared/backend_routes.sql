SELECT route_id, model_name, coalesce(weight, 1) AS weight,
       if(contains(model, '/'), split_part(model, '/', 1), NULL) AS provider,
       substr(model, strpos(model, '/') + 1) AS backend
FROM model_routes
