WITH loaded AS (
  SELECT 'dim_empresa' AS table_name, id_empresa AS ids, 1 AS n FROM ${company_dimension}
  UNION ALL SELECT 'dim_vehiculo', id_vehiculo, 1 FROM ${vehicle_dimension}
  UNION ALL SELECT 'dim_caracteristicas_tecnicas', id_caracteristicas_tecnicas, 1
            FROM ${specifications_dimension}
  UNION ALL SELECT 'dim_combustible', id_combustible, 1 FROM ${fuel_dimension}
  UNION ALL SELECT 'dim_tiempo', id_tiempo, 1 FROM ${time_dimension}
  UNION ALL
  SELECT 'hecho_vehiculo_carga', id_tiempo + id_empresa + id_vehiculo
         + id_caracteristicas_tecnicas + coalesce(id_combustible, 0), n
  FROM (SELECT * EXCLUDE (row_id), count(*) AS n FROM ${permit_fact} GROUP BY ALL)
)
SELECT table_name, completed_in, coalesce(sum(n), 0)::BIGINT AS n_rows,
       count(n) AS n_distinct_rows, coalesce(sum(ids * n), 0)::BIGINT AS id_sum
FROM (VALUES ('dim_empresa', 1), ('dim_vehiculo', 1), ('dim_caracteristicas_tecnicas', 1),
             ('dim_combustible', 1), ('dim_tiempo', 1), ('hecho_vehiculo_carga', 2)
     ) AS tables(table_name, completed_in)
LEFT JOIN loaded USING (table_name)
GROUP BY ALL
