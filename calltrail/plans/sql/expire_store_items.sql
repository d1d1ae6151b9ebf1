SELECT id, start_time, ttl, coalesce(ttl <= epoch(TIMESTAMP '2026-04-28')::BIGINT, false) AS expired
FROM call_store
