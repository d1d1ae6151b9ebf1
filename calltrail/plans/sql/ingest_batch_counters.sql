SELECT batch_id, count(*) AS records,
       count(*) FILTER (outcome = 'logs') AS processed,
       count(*) FILTER (outcome = 'errors') AS errors,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(DISTINCT seq) AS distinct_changes
FROM feed_outcomes
GROUP BY batch_id
