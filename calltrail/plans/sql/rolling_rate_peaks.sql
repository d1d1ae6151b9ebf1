SELECT key_alias, max(requests) AS peak_requests, max(tokens)::BIGINT AS peak_tokens,
       coalesce(peak_requests > rpm_limit, false) AS over_rpm,
       coalesce(peak_tokens > tpm_limit, false) AS over_tpm
FROM (
    SELECT key_alias, count(*) OVER w AS requests, sum(total_tokens) OVER w AS tokens
    FROM keyed_calls
    WHERE started_at IS NOT NULL
    WINDOW w AS (PARTITION BY key_alias ORDER BY epoch_us(started_at) RANGE 59999999 PRECEDING)
) JOIN api_keys USING (key_alias)
GROUP BY key_alias, rpm_limit, tpm_limit
