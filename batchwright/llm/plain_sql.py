"""DuckDB reference queries for validating the output of some jobs on small tables."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_COPY_GROUPS_SQL = f"""
WITH digests AS (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM words
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id,
       coalesce(any_value(n), 0) AS n_shingles,
       min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
