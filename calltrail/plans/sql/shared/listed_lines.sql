-- The columns that a search lists, and the two that it filters and orders by.
SELECT id, call_type, model, start_time, end_time, completion_tokens, prompt_tokens, total_tokens,
       cached_tokens, reasoning_tokens, finish_reason, response_preview, has_tool_calls,
       tool_names, message_count, user_message_preview, device_id, session_id, source_ip,
       log_seq, year || '/' || month AS folder
FROM audit_logs
