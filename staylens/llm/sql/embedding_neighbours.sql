WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding)
      AND list_bool_and([isfinite(value) FOR value IN embedding])
      AND list_bool_or([value != 0 FOR value IN embedding])
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_dot_product(asking.vector, offered.vector) AS score
    FROM usable AS asking JOIN usable AS offered ON len(asking.vector) = len(offered.vector)
    WHERE asking.vec_id % 20 = 0 AND asking.vec_id != offered.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
