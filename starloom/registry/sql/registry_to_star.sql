SELECT fact.* EXCLUDE (row_id), ruc, razon_social, vehicle.* EXCLUDE (id_vehiculo),
       n_asientos, n_llantas, carga_util, p_seco, p_bruto, largo, ancho, alto, combustible,
       fecha_resolucion, vigencia_hasta, fecha_corte,
       year(fecha_corte) AS anio, month(fecha_corte) AS mes
FROM ${permit_fact} fact
JOIN ${cleaned_rows} cleaned ON cleaned.row_id = fact.row_id
JOIN ${vehicle_dimension} vehicle ON vehicle.id_vehiculo = fact.id_vehiculo
