"""Brute-force DuckDB SQL reference implementations of three of the queries."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS whole FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.whole, c.whole)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
        FROM worded)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 0 OR place + 3 <= n
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles"""

# Covers only the base phrase columns of `license_findings`.
BASE_LICENSE_PHRASES = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, place, [word, lead(word) OVER later, lead(word, 2) OVER later] AS three,
        CASE WHEN three[:2] = ['cc', 'by'] THEN 'cc-by'
            WHEN three = ['general', 'public', 'license'] THEN 'gpl'
            WHEN three = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL"""
