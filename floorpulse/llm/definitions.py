"""Reference DuckDB SQL defining the expected results of corpus queries. Not optimized for performance."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT row, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT row, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row, item_id, unnest(range(start, start + width)) AS place
          FROM passages JOIN windows USING (passage, width))
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row)
WHERE NOT is_item
"""
