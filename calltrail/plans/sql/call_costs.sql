SELECT id, start_time, model, micro_usd / 1e6 AS cost_usd,
       if(micro_usd IS NULL, NULL,
          from_cache * (input_price - coalesce(cached_price, input_price)) / 1e6) AS cache_saving_usd
FROM priced_calls
