SELECT * FROM (SELECT DISTINCT * FROM dim_empresa)
QUALIFY count(*) OVER (PARTITION BY id_empresa) = 1
