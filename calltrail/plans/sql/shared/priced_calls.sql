-- Calls with their exact cost in micro-dollars, null if unpriced.
SELECT *,
       least(cached_tokens, prompt_tokens) AS from_cache,
       (prompt_tokens - from_cache) * input_price
           + from_cache * coalesce(cached_price, input_price)
           + completion_tokens * output_price AS micro_usd
FROM keyed_calls LEFT JOIN model_prices USING (model)
