"""Brute-force DuckDB SQL reference implementations of selected corpus queries, used in tests."""

BOILERPLATE_FREE_TEXTS = r"""
WITH lines AS (
    SELECT doc_id, source, line, number,
        regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS numbered(line, number)
    WHERE text != ''
),
judged AS (
    SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS removed
    FROM lines
)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), text[:0]) AS text,
    count(line)::INT AS n_lines, count(*) FILTER (removed)::INT AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND width > 0
),
runs AS (
    SELECT doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS start, unnest(
        [array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]
    ) AS run
    FROM worded JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
),
hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM runs d JOIN runs i USING (run) WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
