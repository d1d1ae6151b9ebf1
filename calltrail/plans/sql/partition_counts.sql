SELECT year, month, count(*) AS log_rows, count(DISTINCT day) AS day_folders,
       regexp_full_match(year || '/' || month, '(202[6-9]|2030)/(0[1-9]|1[0-2])') AS projected
FROM audit_logs
GROUP BY year, month
