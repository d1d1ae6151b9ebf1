SELECT if(started_at IS NULL, 'unknown', left(start_time, 10)) AS start_day, model, call_type,
       count(*) AS calls, count(*) FILTER (failed) AS failures,
       count(*) FILTER (has_tool_calls) AS tool_calls,
       sum(completion_tokens)::BIGINT AS completion_tokens,
       sum(prompt_tokens)::BIGINT AS prompt_tokens,
       sum(total_tokens)::BIGINT AS total_tokens,
       sum(cached_tokens)::BIGINT AS cached_tokens,
       sum(reasoning_tokens)::BIGINT AS reasoning_tokens,
       if(sum(prompt_tokens) > 0, sum(cached_tokens) / sum(prompt_tokens), 0) AS cached_share,
       count(DISTINCT nullif(session_id, '')) AS sessions
FROM logged_calls
GROUP BY start_day, model, call_type
