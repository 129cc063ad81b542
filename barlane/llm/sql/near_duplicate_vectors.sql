WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT own.vec_id, other.vec_id AS partner
    FROM usable AS own
    JOIN usable AS other ON own.vec_id <> other.vec_id
    WHERE list_cosine_similarity(own.vector, other.vector) >= 0.9
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT partner, reached FROM reach JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
