SELECT * EXCLUDE (changed_at, removed)
FROM feed_items
QUALIFY last_seq = max(last_seq) OVER (PARTITION BY id, start_time) AND NOT removed
UNION ALL
SELECT *, NULL FROM call_store ANTI JOIN feed_items USING (id, start_time)
