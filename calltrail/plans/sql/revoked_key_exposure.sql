WITH RECURSIVE reached(key_alias, hops, suspect_key) USING KEY (key_alias) AS (
    SELECT DISTINCT key_alias, 0, key_alias FROM device_links ANTI JOIN api_keys USING (key_alias)
    UNION ALL
    SELECT b.key_alias, min(hops) + 1, min(suspect_key)
    FROM reached AS r
    JOIN device_links AS a ON a.key_alias = r.key_alias
    JOIN device_links AS b USING (device_id)
    WHERE b.key_alias NOT IN (SELECT key_alias FROM recurring.reached)
    GROUP BY b.key_alias
)
SELECT key_alias, team_id, hops, suspect_key FROM reached JOIN api_keys USING (key_alias)
