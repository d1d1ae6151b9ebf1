-- The newest write of each call that has a valid start, with its key.
SELECT * FROM (
    SELECT DISTINCT ON (id, start_time) * FROM feed_writes
    WHERE id <> '' AND started_at IS NOT NULL
    ORDER BY seq DESC
) JOIN callers USING (raw_metadata)
