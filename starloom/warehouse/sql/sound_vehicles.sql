SELECT * FROM (SELECT DISTINCT * FROM dim_vehiculo)
QUALIFY count(*) OVER (PARTITION BY id_vehiculo) = 1
