SELECT DISTINCT seq, batch_id, changed_at, event_name,
       item_keys.id.S AS id, item_keys.startTime.S AS start_time
FROM call_changes
