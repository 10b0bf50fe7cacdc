"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word,
           CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
repeats AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS later
    FROM windows
),
marked AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

LINE_DEDUP = r"""
WITH texts AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
filled AS (
    SELECT doc_id, place,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content <> ''
),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER in_order AS last_place,
           [content, lead(content) OVER in_order, lead(content, 2) OVER in_order] AS three
    FROM filled WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT * FROM windows WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, place) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, 1 AS cut FROM later
),
kept AS (
    SELECT doc_id, count(*) AS n_lines, count(cut) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (cut IS NULL), '') AS rest
    FROM lines LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(rest, text) AS text
FROM documents LEFT JOIN kept USING (doc_id)
"""
