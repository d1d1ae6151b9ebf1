SELECT * EXCLUDE (written_at) FROM audit_logs WHERE source_ip = '192.0.2.10'
