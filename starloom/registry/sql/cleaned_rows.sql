-- The cleaned registry, with each row's delivery.
WITH days AS ${date_texts}
SELECT row_id, src_file, received_at, ruc, razon_social, placa,
       if(isnan(anio_fab), NULL, anio_fab)::BIGINT AS anio_fab, n_chasis, n_motor, marca,
       tipo_servicio AS servicio, clase, combustible,
       granted.day AS fecha_resolucion, nullif(ends.day, DATE '8888-12-31') AS vigencia_hasta,
       cutoff.day AS fecha_corte, motivo_habilitac AS permiso_oper,
       if(isnan(COLUMNS('^n_(ejes|asientos|llantas)$')), NULL,
          COLUMNS('^n_(ejes|asientos|llantas)$'))::BIGINT AS '\0',
       if(isnan(COLUMNS('^(carga_util|p_seco|p_bruto|largo|ancho|alto)$')), NULL,
          COLUMNS('^(carga_util|p_seco|p_bruto|largo|ancho|alto)$')) AS '\0'
FROM registry
LEFT JOIN days granted ON granted.cell = registry.fecha_resolucion
LEFT JOIN days ends ON ends.cell = registry.vigencia_hasta
LEFT JOIN days cutoff ON cutoff.cell = registry.fecha_de_corte
