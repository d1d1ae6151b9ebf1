SELECT request_id, count(log_seq) AS scanned_rows, count(*) FILTER (is_match) AS matches,
       least(matches, page_size) AS returned, matches > page_size AS cut_off
FROM checked_requests LEFT JOIN request_scans USING (request_id, page_size)
WHERE status = 'ok'
GROUP BY request_id, page_size
