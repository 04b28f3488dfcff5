WITH stored AS (
  SELECT replace(id_column, 'id_', 'dim_') AS table_name, [id::VARCHAR] || content AS fields
  FROM ${stored_members} WHERE id_column <> 'id_caracteristicas_tecnicas'
  UNION ALL
  SELECT 'dim_caracteristicas_tecnicas',
         [id_caracteristicas_tecnicas, n_asientos, n_llantas]::VARCHAR[]
           || [replace(x::VARCHAR, 'inf', 'Infinity')
               FOR x IN [carga_util, p_seco, p_bruto, largo, ancho, alto]]
  FROM ${stored_specifications}
  UNION ALL
  SELECT 'hecho_vehiculo_carga',
         [id_tiempo, id_empresa, id_vehiculo, id_caracteristicas_tecnicas,
          id_combustible]::VARCHAR[] || [permiso_oper]
  FROM hecho_vehiculo_carga
)
SELECT table_name, array_to_string([
         CASE WHEN field IS NULL THEN '\N'
              WHEN regexp_matches(field, '[\t"\n\r]') THEN '"' || replace(field, '"', '""') || '"'
              ELSE field END
         FOR field IN fields], chr(9)) AS record
FROM stored
