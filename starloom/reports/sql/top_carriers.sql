WITH fleets AS (
  SELECT fecha_corte, servicio, ruc, count(DISTINCT placa) AS n_vehicles,
         n_vehicles / sum(n_vehicles) OVER (PARTITION BY fecha_corte, servicio) AS share
  FROM ${cleaned_rows}
  WHERE fecha_corte IS NOT NULL AND ruc IS NOT NULL AND placa IS NOT NULL
  GROUP BY fecha_corte, servicio, ruc
)
SELECT fecha_corte, servicio,
       row_number() OVER (market ORDER BY n_vehicles DESC, ruc)::INT AS place,
       ruc, n_vehicles, share, sum(share * share) OVER market AS concentration
FROM fleets
WINDOW market AS (PARTITION BY fecha_corte, servicio)
QUALIFY place <= 10
