WITH steps AS (
    SELECT key_alias, unnest([started_at, ended_at]) AS instant, unnest([1, -1]) AS step
    FROM keyed_calls WHERE ended_at > started_at
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY key_alias ORDER BY instant) AS running FROM steps
)
SELECT key_alias, count(*) // 2 AS calls, max(running)::BIGINT AS peak,
       first(instant ORDER BY running DESC, instant) AS peak_at,
       coalesce(peak > max_parallel_requests, false) AS over_limit
FROM levels JOIN api_keys USING (key_alias)
GROUP BY key_alias, max_parallel_requests
