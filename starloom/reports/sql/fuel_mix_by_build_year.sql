WITH vehicles AS (
  SELECT anio_fab, translate(trim(coalesce(combustible, ''), ' '),
                             'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS fuel
  FROM ${cleaned_rows}
  WHERE placa IS NOT NULL
  QUALIFY 1 = row_number()
    OVER (PARTITION BY placa ORDER BY fecha_corte DESC NULLS LAST, row_id DESC)
)
SELECT anio_fab, count(*) AS n_vehicles, count(*) FILTER (fuel = 'DIESEL') AS n_diesel,
       count(*) FILTER (fuel = 'GASOLINA') AS n_gasolina, count(*) FILTER (fuel = 'GNV') AS n_gnv,
       count(*) FILTER (fuel = 'GLP') AS n_glp, count(*) FILTER (fuel = '') AS n_none,
       count(*) FILTER (fuel NOT IN ('DIESEL', 'GASOLINA', 'GNV', 'GLP', '')) AS n_other
FROM vehicles
GROUP BY anio_fab
