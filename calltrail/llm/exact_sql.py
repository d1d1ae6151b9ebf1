"""Brute-force DuckDB reference queries for the corpus operations that SQL can express."""

TEXT_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start : start + 3], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM shingles AS a
    JOIN shingles AS b USING (shingle)
    JOIN sizes AS size_a ON size_a.doc_id = a.doc_id
    JOIN sizes AS size_b ON size_b.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, size_a.n_shingles, size_b.n_shingles
    HAVING 100 * count(*) >= 80 * (size_a.n_shingles + size_b.n_shingles - count(*))
),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
