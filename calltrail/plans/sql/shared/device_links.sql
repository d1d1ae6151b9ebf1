SELECT DISTINCT key_alias, device_id
FROM audit_logs JOIN callers USING (raw_metadata)
WHERE key_alias IS NOT NULL AND device_id <> ''
