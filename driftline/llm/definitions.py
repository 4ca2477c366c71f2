"""DuckDB reference implementations of the corpus queries expressible in SQL. Tests validate results against them."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), grams AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest(list_transform(range(1, greatest(len(words) - 11, 2)),
                                 lambda first: array_to_string(words[first:first + 12], ' '))) AS gram
    FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id, place,
           list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM grams)) AS taken FROM passages)
    JOIN grams ON gram = array_to_string(words[1:taken], ' ')
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

NEAREST_VECTORS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(64 * unnest(embedding)::DOUBLE) AS value
    FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.value::BIGINT * other.value::BIGINT)::BIGINT AS score
    FROM components query JOIN components other USING (place)
    WHERE query.vec_id % 20 = 0 AND other.vec_id != query.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
