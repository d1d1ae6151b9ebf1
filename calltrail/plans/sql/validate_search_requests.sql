SELECT request_id, status, start_date, end_date, page_size::INT AS page_size,
       (date_diff('month', start_date::DATE, end_date::DATE) + 1)::INT AS month_count
FROM checked_requests WHERE status = 'ok'
UNION ALL
SELECT request_id, status, NULL, NULL, NULL, NULL FROM checked_requests WHERE status <> 'ok'
