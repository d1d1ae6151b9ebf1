SELECT model, tool_name, count(*) AS calls,
       count(DISTINCT nullif(session_id, '')) AS sessions,
       count(DISTINCT nullif(device_id, '')) AS devices,
       calls / model_calls AS call_share
FROM (
    SELECT *, unnest(list_distinct(tool_names)) AS tool_name
    FROM (SELECT *, count(*) OVER (PARTITION BY model) AS model_calls FROM logged_calls)
)
WHERE tool_name IS NOT NULL
GROUP BY model, tool_name, model_calls
