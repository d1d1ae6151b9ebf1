SELECT row_number() OVER (ORDER BY start_time DESC, id DESC, log_seq DESC)::INT AS row_no,
       * EXCLUDE (log_seq, folder)
FROM listed_lines
WHERE folder IN ('2026/02', '2026/03', '2026/04')
  AND start_time >= '2026-02-01' AND start_time < '2026-04-21'
  AND (lower(user_message_preview) LIKE '%cause%rate_limit%'
       OR lower(response_preview) LIKE '%cause%rate_limit%')
QUALIFY row_no <= 200
