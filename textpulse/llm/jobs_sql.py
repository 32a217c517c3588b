"""Simple reference queries for the corpus jobs that can be expressed in DuckDB SQL."""

EXACT_DEDUP = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
WINDOW same AS (PARTITION BY normalized)
"""

EMBEDDING_NEAR_DEDUP = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, len(embedding) AS size, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable AS a JOIN usable AS b USING (label, size)
    WHERE a.vec_id <> b.vec_id AND CASE WHEN a.size = b.size THEN list_cosine_similarity(a.vector, b.vector) END >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""
