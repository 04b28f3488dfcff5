SELECT row_number() OVER (ORDER BY row_id) AS id_vehiculo, * EXCLUDE (row_id, src_file)
FROM ${vehicle_first_rows}
