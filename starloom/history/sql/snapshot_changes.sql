WITH listed AS ${listings}, steps AS (
  SELECT fecha_corte AS earlier, lead(fecha_corte) OVER (ORDER BY fecha_corte) AS later
  FROM (SELECT DISTINCT fecha_corte FROM listed)
  QUALIFY later IS NOT NULL
), compared AS (
  SELECT later AS fecha_corte, placa,
         CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed'
              ELSE 'changed' END AS change,
         [name FOR name IN [
            if(o.ruc IS DISTINCT FROM n.ruc, 'ruc', NULL),
            if(o.n_chasis IS DISTINCT FROM n.n_chasis, 'n_chasis', NULL),
            if(o.n_motor IS DISTINCT FROM n.n_motor, 'n_motor', NULL),
            if(o.clase IS DISTINCT FROM n.clase, 'clase', NULL),
            if(o.combustible IS DISTINCT FROM n.combustible, 'combustible', NULL),
            if(o.vigencia_hasta IS DISTINCT FROM n.vigencia_hasta, 'vigencia_hasta', NULL)]
          IF name IS NOT NULL AND o.row_id IS NOT NULL AND n.row_id IS NOT NULL] AS changed_columns,
         o.ruc AS old_ruc, n.ruc AS new_ruc
  FROM (SELECT * FROM listed JOIN steps ON fecha_corte = earlier) o
  FULL JOIN (SELECT * FROM listed JOIN steps ON fecha_corte = later) n USING (placa, later)
)
SELECT * FROM compared WHERE change <> 'changed' OR changed_columns <> []
