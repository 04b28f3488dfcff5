SELECT 'registry' AS table_name, count(*) AS n_rows FROM registry
UNION ALL SELECT 'dim_empresa', count(*) FROM dim_empresa
UNION ALL SELECT 'dim_vehiculo', count(*) FROM dim_vehiculo
UNION ALL SELECT 'dim_caracteristicas_tecnicas', count(*) FROM dim_caracteristicas_tecnicas
UNION ALL SELECT 'dim_combustible', count(*) FROM dim_combustible
UNION ALL SELECT 'dim_tiempo', count(*) FROM dim_tiempo
UNION ALL SELECT 'hecho_vehiculo_carga', count(*) FROM hecho_vehiculo_carga
