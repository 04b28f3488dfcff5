WITH firsts AS (
  SELECT row_id, combustible, permiso_oper,
         min(row_id) OVER (PARTITION BY fecha_resolucion, vigencia_hasta, fecha_corte) AS dates,
         min(row_id) OVER (PARTITION BY ruc, razon_social) AS company,
         min(row_id) OVER (PARTITION BY placa) AS vehicle,
         min(row_id) OVER (PARTITION BY n_asientos, n_llantas, carga_util, p_seco, p_bruto,
                                        largo, ancho, alto) AS specifications,
         min(row_id) FILTER (combustible IS NOT NULL) OVER (PARTITION BY combustible) AS fuel
  FROM ${cleaned_rows}
)
SELECT row_id,
       dense_rank() OVER (ORDER BY dates) AS id_tiempo,
       dense_rank() OVER (ORDER BY company) AS id_empresa,
       dense_rank() OVER (ORDER BY vehicle) AS id_vehiculo,
       dense_rank() OVER (ORDER BY specifications) AS id_caracteristicas_tecnicas,
       if(fuel IS NULL, NULL, dense_rank() OVER (ORDER BY fuel NULLS LAST)) AS id_combustible,
       permiso_oper
FROM firsts
