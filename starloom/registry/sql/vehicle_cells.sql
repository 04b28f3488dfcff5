SELECT row_id, placa, anio_fab, n_chasis, n_motor, marca, tipo_servicio AS servicio, clase
FROM registry
