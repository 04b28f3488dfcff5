WITH cells AS (
  SELECT 'dim_empresa' AS table_name, * FROM (
    SELECT id_empresa AS row_no, COLUMNS(*)::VARCHAR FROM ${company_dimension}
  ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
  UNION ALL SELECT 'dim_vehiculo', * FROM (
    SELECT id_vehiculo AS row_no, COLUMNS(*)::VARCHAR FROM ${vehicle_dimension}
  ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
  UNION ALL SELECT 'dim_caracteristicas_tecnicas', * FROM (
    SELECT id_caracteristicas_tecnicas AS row_no, COLUMNS(*)::VARCHAR
    FROM ${specifications_dimension}
  ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
  UNION ALL SELECT 'dim_combustible', * FROM (
    SELECT id_combustible AS row_no, COLUMNS(*)::VARCHAR FROM ${fuel_dimension}
  ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
  UNION ALL SELECT 'dim_tiempo', * FROM (
    SELECT id_tiempo AS row_no, COLUMNS(*)::VARCHAR FROM ${time_dimension}
  ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
  UNION ALL SELECT 'hecho_vehiculo_carga', * FROM (
    SELECT row_id AS row_no, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM ${permit_fact}
  ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
), targets AS (
  SELECT table_catalog, table_key[8:] AS table_name, column_list FROM ${catalog_inventory}
  WHERE table_name IN ('dim_empresa', 'dim_vehiculo', 'dim_caracteristicas_tecnicas',
                       'dim_combustible', 'dim_tiempo', 'hecho_vehiculo_carga')
), declared AS (
  SELECT table_catalog, table_name, unnest(column_list, recursive := true) FROM targets
), readings AS (
  -- As text, a double always has a point or an exponent, and a date is no number.
  SELECT table_name, row_no, column_name, trim(nullif(cell, '\N'), ' ') AS text,
         if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL) AS whole,
         column_name IN ('carga_util', 'p_seco', 'p_bruto', 'largo', 'ancho', 'alto')
         OR regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false) AS is_number
  FROM cells
), refusals AS (
  SELECT table_catalog, table_name, count(DISTINCT row_no) AS n_refused,
         list(DISTINCT column_name ORDER BY column_name) AS refusing_columns
  FROM declared JOIN readings USING (table_name, column_name)
  WHERE CASE WHEN text IS NULL THEN is_nullable = 'NO'
             WHEN data_type = 'smallint' THEN try_cast(whole AS SMALLINT) IS NULL
             WHEN data_type = 'integer' THEN try_cast(whole AS INTEGER) IS NULL
             WHEN data_type = 'bigint' THEN whole IS NULL
             WHEN data_type IN ('numeric', 'double precision') THEN NOT is_number END
  GROUP BY ALL
)
SELECT table_catalog, table_name, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_refused, 0) AS n_refused, coalesce(refusing_columns, []) AS refusing_columns
FROM targets
LEFT JOIN (SELECT table_name, count(DISTINCT row_no) AS n_rows FROM cells GROUP BY ALL)
USING (table_name)
LEFT JOIN refusals USING (table_catalog, table_name)
