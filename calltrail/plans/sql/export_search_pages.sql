SELECT place // 200 + 1 AS page_no, (place % 200 + 1)::INT AS row_no,
       log_seq, id, start_time, total_tokens
FROM (
    SELECT *, row_number() OVER (ORDER BY start_time DESC, id DESC, log_seq DESC) - 1 AS place
    FROM listed_lines
    WHERE folder IN ('2026/02', '2026/03', '2026/04')
      AND start_time >= '2026-02-01' AND start_time < '2026-04-21' AND total_tokens >= 1000
)
