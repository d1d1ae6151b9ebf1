-- Each delivered change, with what the ingest does with it and the day it is filed under.
SELECT *,
       CASE WHEN coalesce(event_name, '') NOT IN ('INSERT', 'MODIFY') THEN 'skipped'
            WHEN new_image.id.S <> '' AND new_image.startTime.S <> '' THEN 'logs'
            ELSE 'errors' END AS outcome,
       coalesce(try_cast(regexp_extract(new_image.startTime.S, '^\d{4}-\d\d-\d\d') AS DATE),
                changed_at::DATE) AS filed_on
FROM call_changes
