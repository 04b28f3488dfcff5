-- Each registry row's five natural keys, with the smallest sound id stored for each.
WITH sound AS (
  SELECT * FROM (SELECT DISTINCT * FROM ${stored_members})
  QUALIFY count(*) OVER (PARTITION BY id_column, id) = 1
), keys AS (
  SELECT row_id, [ruc, razon_social] AS id_empresa, [placa] AS id_vehiculo,
         [(x + 0)::VARCHAR
          FOR x IN [n_asientos, n_llantas, carga_util, p_seco, p_bruto, largo, ancho, alto]
         ] AS id_caracteristicas_tecnicas,
         if(combustible IS NULL, NULL, [combustible]) AS id_combustible,
         [fecha_resolucion, vigencia_hasta, fecha_corte]::VARCHAR[] AS id_tiempo
  FROM ${cleaned_rows}
)
SELECT row_id, id_column, key, stored_id
FROM (SELECT * FROM keys UNPIVOT (key FOR id_column IN (COLUMNS(* EXCLUDE (row_id)))))
LEFT JOIN (SELECT id_column, key, min(id) AS stored_id FROM sound GROUP BY ALL)
USING (id_column, key)
