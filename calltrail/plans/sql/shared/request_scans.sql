-- Each valid request with every log line of its months, and whether that line matches.
SELECT request_id, page_size, log_seq, id, start_time,
       start_time >= start_date AND start_time < end_date
       AND coalesce(doc ->> 'model', '') IN ('', model)
       AND coalesce(doc ->> 'call_type', '') IN ('', call_type)
       AND coalesce(doc ->> 'session_id', '') IN ('', session_id)
       AND coalesce(doc ->> 'device_id', '') IN ('', device_id)
       AND coalesce(doc ->> 'source_ip', '') IN ('', source_ip)
       AND coalesce(doc ->> 'finish_reason', '') IN ('', finish_reason)
       AND (has_tool_calls OR json_extract(doc, 'has_tool_calls')::VARCHAR IS DISTINCT FROM 'true')
       AND total_tokens >= coalesce(min_total_tokens, total_tokens)
       AND (contains(lower(user_message_preview), lower(coalesce(doc ->> 'keyword', '')))
            OR contains(lower(response_preview), lower(doc ->> 'keyword'))) AS is_match
FROM checked_requests
JOIN audit_logs ON year || '-' || month BETWEEN left(start_date, 7) AND left(end_date, 7)
WHERE status = 'ok' AND regexp_full_match(year || '-' || month, '\d{4}-(0[1-9]|1[0-2])')
