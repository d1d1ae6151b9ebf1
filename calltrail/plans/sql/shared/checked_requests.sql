-- Requests with their parsed body and their status.
SELECT request_id, doc, start_date, end_date, numbers[2] AS min_total_tokens,
       least(coalesce(numbers[1], 50), 200) AS page_size,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN coalesce(start_date, '') = '' OR coalesce(end_date, '') = '' THEN 'missing_dates'
            WHEN try_cast(start_date AS DATE)::VARCHAR IS DISTINCT FROM start_date
              OR try_cast(end_date AS DATE)::VARCHAR IS DISTINCT FROM end_date THEN 'bad_date'
            WHEN start_date > end_date THEN 'reversed'
            WHEN NOT list_has_all(['VARCHAR', 'NULL'], text_types) OR numbers[1] < 0
              OR list_count(numbers) < list_count(number_texts) THEN 'bad_value'
            ELSE 'ok' END AS status
FROM (
    SELECT *, doc ->> 'start_date' AS start_date, doc ->> 'end_date' AS end_date,
           json_type(doc, ['model', 'call_type', 'session_id', 'device_id', 'source_ip',
                           'finish_reason', 'keyword']) AS text_types,
           json_extract_string(doc, ['page_size', 'min_total_tokens']) AS number_texts,
           list_transform(json_extract(doc, ['page_size', 'min_total_tokens']), lambda given:
               try_cast(trim(regexp_extract(given, '^(-?\d+|"\d+")$'), '"') AS BIGINT)) AS numbers
    FROM (
        SELECT request_id, try_cast(coalesce(nullif(body, ''), '{}') AS JSON) AS doc
        FROM search_requests
    )
)
