SELECT 'Record missing required fields' AS error,
       json_merge_patch('{}', json_object(
           'id', new_image.id, 'startTime', new_image.startTime,
           'model', new_image.model, 'call_type', new_image.call_type))::VARCHAR AS raw_record,
       new_image.id.S AS record_id, new_image.startTime.S AS record_start_time,
       new_image.model.S AS record_model, new_image.call_type.S AS record_call_type,
       strftime(filed_on, '%Y') AS year, strftime(filed_on, '%m') AS month,
       strftime(filed_on, '%d') AS day
FROM feed_outcomes
WHERE outcome = 'errors'
