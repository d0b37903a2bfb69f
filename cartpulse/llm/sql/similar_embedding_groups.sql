WITH RECURSIVE usable AS (
  SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
  SELECT a.vec_id AS src, b.vec_id AS dst FROM usable a JOIN usable b USING (label)
  WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
reached(vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, dst FROM reached JOIN links ON other = src)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links,
  min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
