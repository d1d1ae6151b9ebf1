SELECT key_alias, left(start_time, 16) AS start_minute, count(*) AS requests,
       sum(total_tokens)::BIGINT AS tokens,
       coalesce(requests > rpm_limit, false) AS over_rpm,
       coalesce(tokens > tpm_limit, false) AS over_tpm
FROM keyed_calls JOIN api_keys USING (key_alias)
WHERE started_at IS NOT NULL
GROUP BY key_alias, start_minute, rpm_limit, tpm_limit
HAVING over_rpm OR over_tpm
