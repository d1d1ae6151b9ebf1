SELECT called_name, coalesce(a.model_name, called_name) AS served_name,
       alias_name IS NOT NULL AS is_alias,
       (SELECT count(*) FROM model_routes AS r
        WHERE r.model_name = coalesce(a.model_name, called_name)) AS route_count,
       calls, total_tokens
FROM (
    SELECT called_name, count(*) AS calls, sum(total_tokens)::BIGINT AS total_tokens
    FROM keyed_calls WHERE called_name IS NOT NULL GROUP BY ALL
) LEFT JOIN model_aliases AS a ON alias_name = called_name
