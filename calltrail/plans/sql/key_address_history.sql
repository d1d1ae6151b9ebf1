SELECT key_alias, source_ip,
       row_number() OVER (PARTITION BY key_alias ORDER BY min(started_at), source_ip) AS address_no,
       min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS calls,
       count(DISTINCT nullif(device_id, '')) AS devices,
       key_alias IN (SELECT key_alias FROM api_keys) AS known_key
FROM keyed_calls
WHERE key_alias IS NOT NULL AND source_ip <> '' AND started_at IS NOT NULL
GROUP BY key_alias, source_ip
