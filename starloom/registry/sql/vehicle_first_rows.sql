SELECT placa, row_id, src_file, anio_fab, n_chasis, n_motor, marca, servicio, clase
FROM ${cleaned_rows}
QUALIFY row_number() OVER (PARTITION BY placa ORDER BY row_id) = 1
