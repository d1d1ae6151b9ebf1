WITH RECURSIVE reached AS (
    SELECT key_alias, key_alias AS other FROM device_links
    UNION
    SELECT r.key_alias, b.key_alias
    FROM reached AS r
    JOIN device_links AS a ON a.key_alias = r.other
    JOIN device_links AS b USING (device_id)
), members AS (
    SELECT key_alias, min(other) AS group_key FROM reached GROUP BY key_alias
)
SELECT * FROM members
JOIN (
    SELECT group_key, count(DISTINCT key_alias) AS group_keys,
           count(DISTINCT device_id) AS group_devices
    FROM members JOIN device_links USING (key_alias)
    GROUP BY group_key
) USING (group_key)
