SELECT placa, row_id, fecha_corte, ruc, combustible, vigencia_hasta,
       min(fecha_corte) OVER plate AS first_corte, count(*) OVER plate AS n_rows
FROM ${cleaned_rows}
WHERE placa IS NOT NULL AND fecha_corte IS NOT NULL
WINDOW plate AS (PARTITION BY placa)
QUALIFY row_number() OVER (plate ORDER BY fecha_corte DESC, row_id DESC) = 1
