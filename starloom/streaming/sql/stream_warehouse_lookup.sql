SELECT row_id,
       max(stored_id) FILTER (id_column = 'id_empresa') AS id_empresa,
       max(stored_id) FILTER (id_column = 'id_vehiculo') AS id_vehiculo,
       max(stored_id) FILTER (id_column = 'id_combustible') AS id_combustible,
       bool_or(stored_id IS NULL) AS pending
FROM ${row_keys}
WHERE id_column IN ('id_empresa', 'id_vehiculo', 'id_combustible')
GROUP BY row_id
