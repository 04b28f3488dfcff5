SELECT row_id, id_vehiculo, r.placa,
       r.anio_fab, r.n_chasis, r.n_motor, r.marca, r.servicio, r.clase,
       m.anio_fab AS anio_fab_y, m.n_chasis AS n_chasis_y, m.n_motor AS n_motor_y,
       m.marca AS marca_y, m.servicio AS servicio_y, m.clase AS clase_y
FROM ${cleaned_rows} r
JOIN ${vehicle_dimension} m ON m.placa IS NOT DISTINCT FROM r.placa
WHERE (r.anio_fab, r.n_chasis, r.n_motor, r.marca, r.servicio, r.clase) IS DISTINCT FROM
      (m.anio_fab, m.n_chasis, m.n_motor, m.marca, m.servicio, m.clase)
