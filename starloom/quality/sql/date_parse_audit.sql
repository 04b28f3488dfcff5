WITH cells AS (
  SELECT *, CASE WHEN cell IS NULL THEN 'null' WHEN day IS NULL THEN 'invalid'
                 WHEN column_name = 'vigencia_hasta' AND day = DATE '8888-12-31' THEN 'open'
                 ELSE 'valid' END AS kind
  FROM (SELECT * FROM registry UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (fecha_resolucion, vigencia_hasta, fecha_de_corte)))
  LEFT JOIN ${date_texts} USING (cell)
)
SELECT src_file, column_name,
       count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'open') AS n_open_end,
       count(*) FILTER (kind = 'valid') AS n_valid, count(*) FILTER (kind = 'invalid') AS n_invalid,
       min(day) FILTER (kind = 'valid') AS min_date, max(day) FILTER (kind = 'valid') AS max_date,
       arg_min(cell, row_id) FILTER (kind = 'invalid') AS first_invalid
FROM cells
GROUP BY src_file, column_name
