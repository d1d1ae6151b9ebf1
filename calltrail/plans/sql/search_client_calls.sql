SELECT row_number() OVER (ORDER BY start_time DESC, id DESC, log_seq DESC)::INT AS row_no,
       * EXCLUDE (log_seq, folder)
FROM listed_lines
WHERE folder IN ('2026/03', '2026/04') AND start_time >= '2026-03-25' AND start_time < '2026-04-20'
  AND session_id = '00000000-0000-4000-8000-0000000000b1'
  AND device_id = repeat('b1d0', 16) AND source_ip = '192.0.2.10'
QUALIFY row_no <= 100
