SELECT log_seq, left(start_time, 19) AS time_text,
       coalesce(list_filter(['opus', 'sonnet', 'haiku', 'gpt', 'gemini'],
                            lambda family: contains(lower(model), family))[1], 'other')
           AS model_family,
       coalesce(nullif(split_part(split_part(model, '.', -1), '-v', 1), ''), model) AS model_label,
       finish_reason IN ('max_tokens', 'error') AS failed,
       finish_reason = 'stop' AS ok,
       if(prompt_tokens > 0,
          sign(cached_tokens)
              * ((2000 * abs(cached_tokens::HUGEINT) + prompt_tokens) // (2 * prompt_tokens::HUGEINT))
              / 10, 0) AS cached_pct,
       coalesce(array_to_string(tool_names, ', '), '') AS tools_text,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e3 AS duration_ms
FROM timed_lines
