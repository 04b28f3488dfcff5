WITH fleets AS (
  SELECT ruc, fecha_corte, list(DISTINCT placa) AS plates FROM ${cleaned_rows}
  WHERE fecha_corte IS NOT NULL AND ruc IS NOT NULL AND placa IS NOT NULL
  GROUP BY ruc, fecha_corte
), timeline AS (
  SELECT ruc, fecha_corte, coalesce(plates, []) AS listed,
         lag(listed, 1, []) OVER (PARTITION BY ruc ORDER BY fecha_corte) AS earlier
  FROM (SELECT ruc, min(fecha_corte) AS since FROM fleets GROUP BY ruc)
  JOIN (SELECT DISTINCT fecha_corte FROM fleets) ON fecha_corte >= since
  LEFT JOIN fleets USING (ruc, fecha_corte)
)
SELECT ruc, fecha_corte, len(listed) AS n_vehicles,
       len(listed) - len(list_intersect(listed, earlier)) AS n_gained,
       len(earlier) - len(list_intersect(listed, earlier)) AS n_lost
FROM timeline
