"""DuckDB reference implementations of the corpus queries that can be expressed in SQL. IDs are assumed unique."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

# Compares every pair of documents that share a shingle, so it is only suitable for small corpora.
NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS a_id, b.doc_id AS b_id, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a_id, b_id FROM shared JOIN sizes a ON a.doc_id = a_id JOIN sizes b ON b.doc_id = b_id
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)
),
reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b_id FROM reachable JOIN links ON a_id = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS run
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), unnest([0, 1, 2]) AS steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g'), ' ')
              AS plain
    FROM (SELECT doc_id, source, md5(body) AS text_hash, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE plain <> ''
),
hosts AS (SELECT source AS host, count(DISTINCT body) AS host_docs FROM texts GROUP BY source),
marked AS (
    SELECT *, count(DISTINCT text_hash) OVER (PARTITION BY source, plain) > greatest(4, 0.01 * host_docs) AS is_frequent
    FROM lines JOIN hosts ON source IS NOT DISTINCT FROM host
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_copied, count(*) FILTER (is_frequent) AS n_frequent,
           sum(length(plain)) FILTER (is_frequent) / sum(length(plain)) AS frequent_share
    FROM marked GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_copied, 0) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND coalesce(frequent_share, 0) <= 0.5 AS kept,
       coalesce(n_frequent, 0) AS n_removed_lines,
       coalesce(frequent_share, 0) AS removed_share
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
"""
