SELECT written_day, len(lags) AS calls,
       len(list_filter(lags, lambda seconds: seconds > 70)) AS late_calls,
       lags[ceil(0.5 * len(lags))::BIGINT] AS median_seconds,
       lags[ceil(0.99 * len(lags))::BIGINT] AS p99_seconds,
       lags[-1] AS max_seconds
FROM (
    SELECT strftime(written_at, '%Y-%m-%d') AS written_day,
           list_sort(list((epoch_us(written_at) - epoch_us(ended_at)) / 1e6)) AS lags
    FROM (
        SELECT * FROM timed_lines WHERE ended_at IS NOT NULL
        QUALIFY log_seq = min(log_seq) OVER (PARTITION BY id, start_time)
    )
    GROUP BY written_day
)
