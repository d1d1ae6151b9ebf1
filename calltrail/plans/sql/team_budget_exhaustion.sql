WITH charges AS (
    SELECT team_id, if(t.budget_duration = '1mo', left(start_time, 7), 'all') AS budget_period,
           id, start_time, t.max_budget, coalesce(micro_usd, 0) AS charge
    FROM priced_calls JOIN api_keys USING (key_alias) JOIN teams AS t USING (team_id)
    WHERE started_at IS NOT NULL
), accrued AS (
    SELECT *, sum(charge) OVER so_far / 1e6 AS spend_then_usd,
           count(*) OVER whole - count(*) OVER so_far AS calls_after,
           sum(charge) OVER whole / 1e6 AS spend_usd
    FROM charges
    WINDOW whole AS (PARTITION BY team_id, budget_period),
           so_far AS (PARTITION BY team_id, budget_period ORDER BY start_time, id)
)
SELECT DISTINCT ON (team_id, budget_period) * EXCLUDE (max_budget, charge)
FROM accrued
WHERE spend_then_usd > max_budget
ORDER BY start_time, id
