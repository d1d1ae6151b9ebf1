SELECT id, start_time, last_seq, model, end_time, raw_usage
FROM feed_items
QUALIFY last_seq = max(last_seq) OVER (PARTITION BY id, start_time) AND NOT removed
