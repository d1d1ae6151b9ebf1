SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY start_time DESC, id DESC, log_seq DESC)::INT AS row_no,
       log_seq, id, start_time
FROM request_scans
WHERE is_match
QUALIFY row_no <= page_size
