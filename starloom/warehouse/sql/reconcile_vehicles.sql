WITH stored AS (
  SELECT * FROM ${sound_vehicles}
  WHERE placa IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY placa ORDER BY id_vehiculo) = 1
), compared AS (
  SELECT placa, row_id, id_vehiculo,
         [name FOR name IN [if(r.anio_fab IS DISTINCT FROM s.anio_fab, 'anio_fab', NULL),
                            if(r.n_chasis IS DISTINCT FROM s.n_chasis, 'n_chasis', NULL),
                            if(r.n_motor IS DISTINCT FROM s.n_motor, 'n_motor', NULL),
                            if(r.marca IS DISTINCT FROM s.marca, 'marca', NULL),
                            if(r.servicio IS DISTINCT FROM s.servicio, 'servicio', NULL),
                            if(r.clase IS DISTINCT FROM s.clase, 'clase', NULL)]
          IF name IS NOT NULL AND row_id IS NOT NULL AND id_vehiculo IS NOT NULL] AS differing
  FROM (SELECT * FROM ${vehicle_first_rows} WHERE placa IS NOT NULL) r
  FULL JOIN stored s USING (placa)
)
SELECT placa, row_id, id_vehiculo,
       CASE WHEN id_vehiculo IS NULL THEN 'only_registry' WHEN row_id IS NULL THEN 'only_warehouse'
            WHEN differing = [] THEN 'same' ELSE 'different' END AS status,
       differing
FROM compared
