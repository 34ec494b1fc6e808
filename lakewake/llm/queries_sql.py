"""Independent DuckDB SQL reference implementations of the queries, for use on small tables."""

SHINGLE_CLASSES = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT node,
           concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
                     lead(word, 3) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY node ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT node, count(*) AS size FROM shingles GROUP BY node
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (node)
), links AS (
    SELECT a.node, b.node AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach (node, reached_id) AS (
    SELECT node, doc_id FROM texts
    UNION
    SELECT other, reached_id FROM reach JOIN links USING (node)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached_id) AS component_id
FROM texts JOIN reach USING (node) LEFT JOIN sizes USING (node)
GROUP BY node, doc_id, size
"""
