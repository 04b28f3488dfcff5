-- The stored specifications, with NaN read as null.
SELECT id_caracteristicas_tecnicas, n_asientos, n_llantas,
       if(isnan(COLUMNS('^(carga_util|p_seco|p_bruto|largo|ancho|alto)$')), NULL,
          COLUMNS('^(carga_util|p_seco|p_bruto|largo|ancho|alto)$')) AS '\0'
FROM dim_caracteristicas_tecnicas
