WITH held AS (SELECT * FROM ${cleaned_rows} WHERE placa IS NOT NULL AND ruc IS NOT NULL)
SELECT p.*, l.fecha_corte AS prior_corte, l.ruc AS prior_ruc, l.ruc <> p.ruc AS changed_holder
FROM (SELECT DISTINCT placa, ruc, fecha_resolucion FROM held WHERE fecha_resolucion IS NOT NULL) p
LEFT JOIN held l ON l.placa = p.placa AND l.fecha_corte < p.fecha_resolucion
QUALIFY 1 = row_number()
  OVER (PARTITION BY p.placa, p.ruc, p.fecha_resolucion ORDER BY l.fecha_corte DESC, l.row_id)
