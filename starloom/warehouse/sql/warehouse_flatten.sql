SELECT *
FROM hecho_vehiculo_carga
LEFT JOIN ${sound_companies} USING (id_empresa)
LEFT JOIN ${sound_vehicles} USING (id_vehiculo)
LEFT JOIN (SELECT * FROM (SELECT DISTINCT * FROM ${stored_specifications})
           QUALIFY count(*) OVER (PARTITION BY id_caracteristicas_tecnicas) = 1)
  USING (id_caracteristicas_tecnicas)
LEFT JOIN (SELECT * FROM (SELECT DISTINCT * FROM dim_combustible)
           QUALIFY count(*) OVER (PARTITION BY id_combustible) = 1) USING (id_combustible)
LEFT JOIN (SELECT * FROM (SELECT DISTINCT * FROM dim_tiempo)
           QUALIFY count(*) OVER (PARTITION BY id_tiempo) = 1) USING (id_tiempo)
