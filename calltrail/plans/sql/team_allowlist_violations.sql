SELECT id, start_time, key_alias, team_id, called_name, finish_reason
FROM keyed_calls JOIN api_keys USING (key_alias) JOIN teams USING (team_id)
WHERE len(teams.models) > 0 AND NOT list_contains(teams.models, called_name)
