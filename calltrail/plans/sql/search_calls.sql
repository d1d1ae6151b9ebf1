SELECT row_number() OVER (ORDER BY start_time DESC, id DESC, log_seq DESC)::INT AS row_no,
       * EXCLUDE (log_seq, folder)
FROM listed_lines
WHERE folder = '2026/04' AND start_time >= '2026-04-01' AND start_time < '2026-04-20'
  AND model = 'us.quill.aria-opus-r2-v1' AND call_type = 'anthropic_messages'
  AND total_tokens >= 1000 AND has_tool_calls
QUALIFY row_no <= 50
