WITH prevailing AS (
  SELECT ruc, fecha_corte, razon_social FROM ${cleaned_rows}
  WHERE ruc IS NOT NULL AND fecha_corte IS NOT NULL AND razon_social IS NOT NULL
  GROUP BY ruc, fecha_corte, razon_social
  QUALIFY row_number() OVER (PARTITION BY ruc, fecha_corte ORDER BY count(*) DESC, min(row_id)) = 1
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY ruc ORDER BY fecha_corte)
            - row_number() OVER (PARTITION BY ruc, razon_social ORDER BY fecha_corte) AS run
  FROM prevailing
)
SELECT ruc, row_number() OVER in_time AS version_no, razon_social, min(fecha_corte) AS valid_from,
       lead(min(fecha_corte)) OVER in_time AS valid_to, max(fecha_corte) AS last_seen
FROM runs
GROUP BY ruc, razon_social, run
WINDOW in_time AS (PARTITION BY ruc ORDER BY min(fecha_corte))
