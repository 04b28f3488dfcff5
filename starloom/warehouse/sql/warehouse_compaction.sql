WITH sound AS (
  SELECT * FROM (SELECT DISTINCT * FROM ${stored_members})
  QUALIFY count(*) OVER (PARTITION BY id_column, id) = 1
), moves AS (
  SELECT id_column, id, min(id) OVER (PARTITION BY id_column, key) AS kept
  FROM sound QUALIFY kept <> id
)
SELECT coalesce(t.kept, id_tiempo) AS id_tiempo, coalesce(e.kept, id_empresa) AS id_empresa,
       coalesce(v.kept, id_vehiculo) AS id_vehiculo,
       coalesce(s.kept, id_caracteristicas_tecnicas) AS id_caracteristicas_tecnicas,
       coalesce(c.kept, id_combustible) AS id_combustible, permiso_oper,
       list_count([t.kept, e.kept, v.kept, s.kept, c.kept])::INT AS n_repointed
FROM hecho_vehiculo_carga
LEFT JOIN moves t ON t.id_column = 'id_tiempo' AND t.id = id_tiempo
LEFT JOIN moves e ON e.id_column = 'id_empresa' AND e.id = id_empresa
LEFT JOIN moves v ON v.id_column = 'id_vehiculo' AND v.id = id_vehiculo
LEFT JOIN moves s
  ON s.id_column = 'id_caracteristicas_tecnicas' AND s.id = id_caracteristicas_tecnicas
LEFT JOIN moves c ON c.id_column = 'id_combustible' AND c.id = id_combustible
