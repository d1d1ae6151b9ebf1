-- Log lines with their start and end as instants, null unless valid.
SELECT * EXCLUDE (instants), instants[1] AS started_at, instants[2] AS ended_at
FROM (
    SELECT *, list_transform([start_time, end_time], lambda written: if(
        regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'),
        try_cast(written AS TIMESTAMP), NULL)) AS instants
    FROM audit_logs
)
