WITH RECURSIVE names AS MATERIALIZED (
  SELECT DISTINCT ruc,
         nullif(upper(regexp_replace(strip_accents(razon_social), '[^A-Za-z0-9]', '', 'g')), '')
           AS key
  FROM registry WHERE ruc IS NOT NULL
), reach AS (
  SELECT DISTINCT ruc, ruc AS reached FROM names
  UNION
  SELECT reach.ruc, b.ruc FROM reach JOIN names a ON a.ruc = reached JOIN names b USING (key)
)
SELECT reach.ruc, min(reached) AS cluster_ruc, count(DISTINCT reached) AS n_rucs,
       count(DISTINCT key) AS n_names
FROM reach JOIN names ON names.ruc = reached
GROUP BY reach.ruc
