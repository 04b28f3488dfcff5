WITH cells AS (
  SELECT *, nullif(upper(regexp_replace(strip_accents(spelling), '[^A-Za-z0-9]', '', 'g')), '') AS key,
         count(*) OVER same AS n_rows, min(row_id) OVER same AS first_row
  FROM (SELECT row_id, ruc, placa, n_chasis, n_motor, marca, tipo_servicio, clase, combustible,
               motivo_habilitac FROM registry)
  UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
  WINDOW same AS (PARTITION BY column_name, spelling)
), chosen AS (
  SELECT *, if(key IS NULL, spelling, first_value(spelling) OVER (
              PARTITION BY column_name, key ORDER BY n_rows DESC, first_row)) AS standard
  FROM cells
), by_row AS (
  SELECT row_id, map(list(column_name), list(standard)) AS own,
         count(*) FILTER (standard <> spelling)::INT AS n_changed
  FROM chosen GROUP BY row_id
)
SELECT row_id, own['ruc'] AS ruc, own['placa'] AS placa, own['n_chasis'] AS n_chasis,
       own['n_motor'] AS n_motor, own['marca'] AS marca, own['tipo_servicio'] AS tipo_servicio,
       own['clase'] AS clase, own['combustible'] AS combustible,
       own['motivo_habilitac'] AS motivo_habilitac, n_changed
FROM by_row
