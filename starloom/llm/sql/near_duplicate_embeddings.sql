WITH RECURSIVE usable AS MATERIALIZED (
  SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
  SELECT one.vec_id AS a, other.vec_id AS b FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
  WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95),
reachable(vec_id, other_id) AS (
  SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reachable JOIN links ON other_id = a)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reachable GROUP BY vec_id
