-- The first row of each plate and cut-off.
SELECT * FROM ${cleaned_rows}
WHERE placa IS NOT NULL AND fecha_corte IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY placa, fecha_corte ORDER BY row_id) = 1
