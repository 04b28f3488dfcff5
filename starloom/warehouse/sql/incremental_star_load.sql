WITH last_ids AS (
  SELECT id_column, max(id) AS last_id
  FROM (SELECT id_column, id FROM ${stored_members} UNION ALL SELECT * FROM ${fact_ids})
  GROUP BY id_column
), numbered AS (
  SELECT row_id, id_column, stored_id IS NULL AS is_new,
         coalesce(stored_id, coalesce(last_id, 0)
           + dense_rank() OVER (PARTITION BY id_column, stored_id IS NULL ORDER BY first_row)) AS id
  FROM (SELECT *, min(row_id) OVER (PARTITION BY id_column, key) AS first_row FROM ${row_keys})
  LEFT JOIN last_ids USING (id_column)
)
SELECT row_id,
       max(id) FILTER (id_column = 'id_tiempo') AS id_tiempo,
       max(id) FILTER (id_column = 'id_empresa') AS id_empresa,
       max(id) FILTER (id_column = 'id_vehiculo') AS id_vehiculo,
       max(id) FILTER (id_column = 'id_caracteristicas_tecnicas') AS id_caracteristicas_tecnicas,
       max(id) FILTER (id_column = 'id_combustible') AS id_combustible,
       motivo_habilitac AS permiso_oper, count_if(is_new)::INT AS n_new_members
FROM numbered JOIN registry USING (row_id)
GROUP BY row_id, motivo_habilitac
