-- Changes that name a store item, with the state they leave it in.
SELECT DISTINCT item_keys.id.S AS id, item_keys.startTime.S AS start_time,
       new_image.endTime.S AS end_time, new_image.call_type.S AS call_type,
       new_image.model.S AS model, new_image.messages.S AS raw_messages,
       new_image.response.S AS raw_response, new_image.usage.S AS raw_usage,
       new_image.metadata.S AS raw_metadata, new_image.modelParameters.S AS raw_model_parameters,
       try_cast(regexp_extract(new_image.ttl.N, '^[+-]?\d+$') AS BIGINT) AS ttl,
       seq AS last_seq, changed_at, event_name = 'REMOVE' AS removed
FROM call_changes
WHERE event_name IN ('INSERT', 'MODIFY', 'REMOVE')
  AND item_keys.id.S <> '' AND item_keys.startTime.S <> ''
