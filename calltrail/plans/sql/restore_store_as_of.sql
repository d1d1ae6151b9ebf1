WITH decided AS (
    SELECT *, changed_at <= TIMESTAMP '2026-05-01' AS happened
    FROM feed_items
    QUALIFY last_seq = max(last_seq) OVER (PARTITION BY id, start_time, happened)
), present AS (
    SELECT id, start_time, model, end_time, raw_usage FROM decided WHERE happened AND NOT removed
    UNION ALL
    SELECT id, start_time, model, end_time, raw_usage
    FROM call_store ANTI JOIN (SELECT * FROM decided WHERE happened) USING (id, start_time)
)
SELECT present.*,
       CASE WHEN removed THEN 'removed' WHEN NOT removed THEN 'rewritten' ELSE 'unchanged' END AS fate
FROM present LEFT JOIN (SELECT * FROM decided WHERE NOT happened) USING (id, start_time)
