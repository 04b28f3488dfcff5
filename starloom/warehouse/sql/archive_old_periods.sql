WITH old_ids AS (
  SELECT id_tiempo FROM (SELECT DISTINCT * FROM dim_tiempo)
  GROUP BY id_tiempo HAVING count(*) = 1 AND min(fecha_corte) < DATE '2022-07-01'
), facts AS (
  SELECT *, coalesce(id_tiempo IN (SELECT id_tiempo FROM old_ids), false) AS is_old
  FROM hecho_vehiculo_carga
), uses AS (
  SELECT 'dim_' || id_column[4:] AS table_name, id_value,
         bool_or(is_old) AS by_old, bool_and(is_old) AS only_by_old
  FROM facts UNPIVOT (id_value FOR id_column IN (COLUMNS('^id_')))
  GROUP BY ALL
), members AS (
  SELECT 'dim_empresa' AS table_name, id_empresa AS id_value FROM dim_empresa
  UNION ALL SELECT 'dim_vehiculo', id_vehiculo FROM dim_vehiculo
  UNION ALL SELECT 'dim_caracteristicas_tecnicas', id_caracteristicas_tecnicas
            FROM dim_caracteristicas_tecnicas
  UNION ALL SELECT 'dim_combustible', id_combustible FROM dim_combustible
  UNION ALL SELECT 'dim_tiempo', id_tiempo FROM dim_tiempo
)
SELECT table_name, id_value, count(*) FILTER (only_by_old IS NOT TRUE) AS n_live,
       count(*) FILTER (by_old) AS n_archived
FROM members LEFT JOIN uses USING (table_name, id_value)
GROUP BY ALL
UNION ALL
SELECT 'hecho_vehiculo_carga', id_tiempo, count(*) FILTER (NOT is_old), count(*) FILTER (is_old)
FROM facts GROUP BY id_tiempo
