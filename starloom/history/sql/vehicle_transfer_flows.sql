WITH held AS (
  SELECT placa, fecha_corte, arg_min(ruc, row_id) AS to_ruc,
         lag(to_ruc) OVER (PARTITION BY placa ORDER BY fecha_corte) AS from_ruc
  FROM ${cleaned_rows}
  WHERE ruc IS NOT NULL AND fecha_corte IS NOT NULL AND regexp_matches(placa, '[1-9]')
  GROUP BY placa, fecha_corte
)
SELECT from_ruc, to_ruc, count(*) AS n_transfers, count(DISTINCT placa) AS n_vehicles,
       min(fecha_corte) AS first_date, max(fecha_corte) AS last_date
FROM held
WHERE from_ruc <> to_ruc
GROUP BY from_ruc, to_ruc
