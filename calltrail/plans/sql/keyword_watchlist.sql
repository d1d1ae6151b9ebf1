SELECT keyword, log_seq, id, start_time,
       contains(lower(user_message_preview), lower(keyword)) AS in_user_message,
       contains(lower(response_preview), lower(keyword)) AS in_response
FROM (
    SELECT *, unnest(['error', 'update', 'rate_limit', '100%', 'ÉCHEC', '超时']) AS keyword
    FROM audit_logs
)
WHERE in_user_message OR in_response
