SELECT key_alias, left(start_time, 7) AS start_month, count(*) AS calls,
       coalesce(sum(
           greatest(prompt_tokens - cached_tokens, 0) * input_price
           + least(cached_tokens, prompt_tokens) * coalesce(cached_price, input_price)
           + completion_tokens * output_price), 0) / 1e6 AS spend_usd,
       coalesce(budget_duration = '1mo' AND spend_usd > max_budget, false) AS over_budget
FROM feed_calls JOIN api_keys USING (key_alias) LEFT JOIN model_prices USING (model)
GROUP BY key_alias, start_month, budget_duration, max_budget
