WITH RECURSIVE serials AS MATERIALIZED (
  SELECT DISTINCT placa, kind, serial
  FROM registry UNPIVOT INCLUDE NULLS (serial FOR kind IN (n_chasis, n_motor))
  WHERE regexp_matches(placa, '[1-9]')
), reach AS (
  SELECT DISTINCT placa, placa AS reached FROM serials
  UNION
  SELECT reach.placa, b.placa
  FROM reach JOIN serials a ON a.placa = reached JOIN serials b USING (kind, serial)
  WHERE regexp_matches(serial, '[1-9]')
)
SELECT placa, min(reached) AS cluster_placa, count(*) AS n_plates FROM reach GROUP BY placa
