-- The 20 highest inner products, in steps of 1/64, of every embedding whose id is divisible by 20.
WITH vectors AS (
    SELECT vec_id, [floor(64 * component::DOUBLE) FOR component IN embedding] AS steps
    FROM embeddings
    WHERE len([component FOR component IN embedding IF isfinite(component)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.steps, other.steps)::BIGINT AS score
    FROM vectors AS asked
    JOIN vectors AS other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
