SELECT session_id, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS calls,
       count(*) FILTER (failed) AS failures, sum(total_tokens)::BIGINT AS total_tokens,
       max(message_count) AS max_message_count,
       list_sort(list_filter(list(DISTINCT model), lambda named: named <> '')) AS models,
       list_sort(list_filter(list_distinct(flatten(list(tool_names))), lambda named: named <> ''))
           AS tools,
       first(user_message_preview ORDER BY started_at, log_seq) AS opening_message,
       last(finish_reason ORDER BY started_at, log_seq) AS last_finish_reason
FROM logged_calls
WHERE session_id <> '' AND started_at IS NOT NULL
GROUP BY session_id
