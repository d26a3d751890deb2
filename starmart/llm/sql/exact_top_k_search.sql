WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT queries.vec_id AS query_id, vectors.vec_id, list_inner_product(queries.vector, vectors.vector)::BIGINT AS score
    FROM vectors AS queries
    JOIN vectors ON vectors.vec_id != queries.vec_id
    WHERE queries.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
