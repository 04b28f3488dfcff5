SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS n_rows,
       count(DISTINCT (src_file, received_at)) AS n_deliveries
FROM ${cleaned_rows}
GROUP BY ruc, razon_social, placa, anio_fab, n_chasis, n_motor, marca, servicio, clase, combustible,
         fecha_resolucion, vigencia_hasta, fecha_corte, permiso_oper, n_ejes, n_asientos, n_llantas,
         carga_util, p_seco, p_bruto, largo, ancho, alto
HAVING count(*) > 1
