SELECT seq, len(called) > 0 AS has_tool_calls,
       list_filter(called, lambda tool, place: list_position(called, tool) = place) AS tool_names
FROM (
    SELECT seq, regexp_extract_all(
        response, '(?s)Function\(arguments=.*?, name=''([\pL\pN_]+)''\)', 1) AS called
    FROM feed_writes
)
