SELECT left(start_time, 7) AS start_month,
       CASE grouping(team_id, model) WHEN 0 THEN 'model' WHEN 1 THEN 'team' ELSE 'month' END AS grain,
       team_id, model, count(*) AS calls, count(*) - count(micro_usd) AS unpriced_calls,
       sum(total_tokens)::BIGINT AS total_tokens, coalesce(sum(micro_usd), 0) / 1e6 AS spend_usd
FROM priced_calls LEFT JOIN api_keys USING (key_alias)
WHERE started_at IS NOT NULL
GROUP BY start_month, ROLLUP (team_id, model)
