SELECT date_trunc('hour', changed_at) AS window_start,
       count(*) FILTER (outcome = 'logs') AS processed,
       count(*) FILTER (outcome = 'errors') AS errors,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       errors / nullif(processed + errors, 0) AS error_rate
FROM feed_outcomes
GROUP BY window_start
