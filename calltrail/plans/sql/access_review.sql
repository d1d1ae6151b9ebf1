SELECT key_alias, called_name, calls,
       coalesce(len(k.models) = 0 OR list_contains(k.models, called_name), true) AS key_allows,
       coalesce(len(t.models) = 0 OR list_contains(t.models, called_name), true) AS team_allows,
       r.model_name IS NOT NULL AS has_route,
       key_allows AND team_allows AND has_route AS admitted,
       if(admitted, 0, tokens) AS tokens_outside_rules
FROM (
    SELECT key_alias, called_name, count(*) AS calls, sum(total_tokens)::BIGINT AS tokens
    FROM keyed_calls WHERE called_name IS NOT NULL GROUP BY ALL
)
JOIN api_keys AS k USING (key_alias)
LEFT JOIN teams AS t USING (team_id)
LEFT JOIN model_aliases AS a ON alias_name = called_name
LEFT JOIN (SELECT DISTINCT model_name FROM model_routes) AS r
    ON r.model_name = coalesce(a.model_name, called_name)
