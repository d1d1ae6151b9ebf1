SELECT object_key, prefix, keep_days,
       coalesce(written_at + to_days(keep_days) <= TIMESTAMP '2026-05-21', false) AS expired,
       strlen(body) AS size_bytes
FROM bucket_objects
LEFT JOIN (VALUES ('logs/', 90), ('errors/', 180), ('athena-results/', 7)) AS rules(prefix, keep_days)
    ON starts_with(object_key, prefix)
