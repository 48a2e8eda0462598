"""DuckDB reference queries for the exact jobs in `jobs`, run against a `documents` view."""

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

EXACT_DUPLICATES_SQL = f"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '{_WHITESPACE_PATTERN}', ' ', 'g')) AS digest
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, digest AS text_sha256
FROM digests
WINDOW copies AS (PARTITION BY digest)
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words
    FROM documents
), words AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT row_id, word, place,
        coalesce(width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (row_id)
GROUP BY row_id, doc_id
"""
