-- Inserts and updates, with the fields that patterns can read from their texts.
SELECT seq, id, start_time, model, response, raw_metadata,
       if(regexp_full_match(start_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'),
          try_cast(start_time AS TIMESTAMP), NULL) AS started_at,
       coalesce(nullif(regexp_extract(response, 'finish_reason=''([\pL\pN_]+)''', 1), ''), 'unknown')
           AS finish_reason,
       counts[1] AS completion_tokens, counts[2] AS prompt_tokens, counts[3] AS total_tokens,
       counts[4] AS cached_tokens, counts[5] AS reasoning_tokens
FROM (
    SELECT seq, new_image.id.S AS id, new_image.startTime.S AS start_time,
           coalesce(new_image.model.S, '') AS model, coalesce(new_image.response.S, '') AS response,
           new_image.metadata.S AS raw_metadata,
           list_transform([
               regexp_extract(new_image.usage.S, '(?:^|[^\pL\pN_])completion_tokens=(\d+)', 1),
               regexp_extract(new_image.usage.S, '(?:^|[^\pL\pN_])prompt_tokens=(\d+)', 1),
               regexp_extract(new_image.usage.S, '(?:^|[^\pL\pN_])total_tokens=(\d+)', 1),
               regexp_extract(new_image.usage.S, 'cached_tokens=(\d+)', 1),
               regexp_extract(new_image.usage.S, 'reasoning_tokens=(\d+)', 1)
           ], lambda digits: coalesce(try_cast(digits AS BIGINT), 0)) AS counts
    FROM call_changes
    WHERE event_name IN ('INSERT', 'MODIFY')
)
