SELECT year, month, day, count(*) AS log_rows,
       count(*) FILTER (started_at IS NULL) AS bad_start,
       count(*) FILTER (ended_at IS NULL) AS bad_end,
       count(*) FILTER (ended_at < started_at) AS ends_early,
       count(*) FILTER (total_tokens <> prompt_tokens::HUGEINT + completion_tokens) AS total_mismatch,
       count(*) FILTER (cached_tokens > prompt_tokens) AS cached_over_prompt,
       count(*) FILTER (finish_reason = 'unknown') AS unknown_finish,
       count(*) FILTER (message_count = 0) AS no_messages,
       count(*) FILTER (concat(device_id, session_id, source_ip) = '') AS anonymous
FROM timed_lines
GROUP BY ALL
