WITH flagged AS (
  SELECT *, [ruc, n_motor, servicio, clase, combustible] AS state,
         state IS DISTINCT FROM lag(state) OVER (PARTITION BY placa ORDER BY fecha_corte) AS begins
  FROM ${listings}
), versions AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY placa ORDER BY fecha_corte) AS version_no
  FROM flagged
)
SELECT placa, version_no, ruc, n_motor, servicio, clase, combustible,
       min(fecha_corte) AS valid_from,
       lead(min(fecha_corte)) OVER (PARTITION BY placa ORDER BY version_no) AS valid_to,
       max(fecha_corte) AS last_seen
FROM versions
GROUP BY placa, version_no, ruc, n_motor, servicio, clase, combustible
