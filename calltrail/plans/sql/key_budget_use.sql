SELECT key_alias, if(budget_duration = '1mo', left(start_time, 7), 'all') AS budget_period,
       count(*) AS calls, count(*) - count(micro_usd) AS unpriced_calls,
       coalesce(sum(micro_usd), 0) / 1e6 AS spend_usd,
       if(max_budget > 0, spend_usd / max_budget, NULL) AS used_share,
       coalesce(spend_usd > max_budget, false) AS over_budget
FROM priced_calls JOIN api_keys USING (key_alias)
WHERE started_at IS NOT NULL
GROUP BY key_alias, budget_period, max_budget
