SELECT row_number() OVER (ORDER BY start_time DESC, id DESC, log_seq DESC)::INT AS row_no,
       * EXCLUDE (log_seq, folder)
FROM listed_lines
WHERE folder = '2026/04' AND start_time >= '2026-04-13' AND start_time < '2026-04-20'
QUALIFY row_no <= 50
