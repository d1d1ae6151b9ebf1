SELECT row_number() OVER (ORDER BY start_time DESC, id DESC)::INT AS row_no,
       id, model, call_type, start_time, raw_usage,
       (SELECT count(*) FROM call_store) AS store_items
FROM call_store
WHERE regexp_full_match(start_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
  AND try_cast(start_time AS TIMESTAMP) IS NOT NULL
QUALIFY row_no <= 5
