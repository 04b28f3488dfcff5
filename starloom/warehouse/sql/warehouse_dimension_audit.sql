WITH members AS (
  SELECT *,
         count(DISTINCT content) OVER (PARTITION BY id_column, id) AS n_contents,
         count(DISTINCT id) OVER (PARTITION BY id_column, key) AS n_ids_of_key,
         EXISTS (FROM ${fact_ids} f WHERE f.id_column = m.id_column AND f.id = m.id) AS used
  FROM ${stored_members} m
)
SELECT table_name, count(id) AS n_rows,
       count(id) - count(DISTINCT (id, content)) FILTER (id IS NOT NULL) AS n_repeats,
       count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (n_contents > 1) AS n_ambiguous_ids,
       count(DISTINCT key) AS n_keys, count(DISTINCT key) FILTER (n_ids_of_key > 1) AS n_split_keys,
       count(DISTINCT id) FILTER (NOT used) AS n_unused_ids
FROM unnest(['dim_empresa', 'dim_vehiculo', 'dim_caracteristicas_tecnicas', 'dim_combustible',
             'dim_tiempo']) AS dimensions(table_name)
LEFT JOIN members ON id_column = replace(table_name, 'dim_', 'id_')
GROUP BY table_name
