"""DuckDB reference queries for the corpus jobs whose results are algorithm-independent."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
), grouped AS (
    SELECT *, count(*) OVER (PARTITION BY normalised) AS group_size,
        first(doc_id) OVER (PARTITION BY normalised ORDER BY size DESC, doc_id) AS keep_id
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM grouped
"""
