-- Every stored dimension row, with its natural key and its whole content as lists of text.
SELECT 'id_empresa' AS id_column, id_empresa AS id, [ruc, razon_social] AS key, key AS content
FROM dim_empresa
UNION ALL
SELECT 'id_vehiculo', id_vehiculo, [placa],
       [placa, anio_fab::VARCHAR, n_chasis, n_motor, marca, servicio, clase]
FROM dim_vehiculo
UNION ALL
SELECT 'id_caracteristicas_tecnicas', id_caracteristicas_tecnicas,
       [(x + 0)::VARCHAR
        FOR x IN [n_asientos, n_llantas, carga_util, p_seco, p_bruto, largo, ancho, alto]] AS key,
       key
FROM ${stored_specifications}
UNION ALL
SELECT 'id_combustible', id_combustible, [combustible], [combustible] FROM dim_combustible
UNION ALL
SELECT 'id_tiempo', id_tiempo, [fecha_resolucion, vigencia_hasta, fecha_corte]::VARCHAR[] AS key,
       key || [anio, mes]::VARCHAR[]
FROM dim_tiempo
