WITH stored AS (
  SELECT * FROM ${sound_vehicles}
  QUALIFY row_number() OVER (PARTITION BY placa ORDER BY id_vehiculo) = 1
)
SELECT row_id, r.placa, r.anio_fab, r.n_chasis, r.n_motor, r.marca, r.servicio, r.clase,
       id_vehiculo, s.anio_fab AS anio_fab_y, s.n_chasis AS n_chasis_y, s.n_motor AS n_motor_y,
       s.marca AS marca_y, s.servicio AS servicio_y, s.clase AS clase_y
FROM ${cleaned_rows} r
LEFT JOIN stored s ON s.placa IS NOT DISTINCT FROM r.placa
