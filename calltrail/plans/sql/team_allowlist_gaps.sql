WITH required AS (
    SELECT DISTINCT coalesce(r.model_name, alias_name) AS missing_name,
           CASE WHEN alias_name IS NULL THEN 'catalogue' WHEN route_id IS NULL THEN 'alias'
                ELSE 'both' END AS kind
    FROM model_routes AS r FULL JOIN model_aliases ON alias_name = r.model_name
)
SELECT team_id, missing_name, kind,
       (SELECT count(*) FROM keyed_calls JOIN api_keys AS k USING (key_alias)
        WHERE k.team_id = teams.team_id AND called_name = missing_name) AS calls
FROM teams JOIN required ON len(models) > 0 AND NOT list_contains(models, missing_name)
