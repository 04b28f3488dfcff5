WITH filled AS (
  SELECT placa,
         last_value(COLUMNS(['anio_fab', 'n_chasis', 'n_motor', 'marca', 'servicio', 'clase',
                             'combustible']) IGNORE NULLS) OVER in_time AS '\0',
         list_count([anio_fab::VARCHAR, n_chasis, n_motor, marca, servicio, clase, combustible])
           AS n_own
  FROM ${cleaned_rows}
  WHERE placa IS NOT NULL
  WINDOW in_time AS (PARTITION BY placa ORDER BY fecha_corte NULLS FIRST, row_id)
  QUALIFY lead(row_id) OVER in_time IS NULL
)
SELECT * EXCLUDE (n_own),
       (list_count([anio_fab::VARCHAR, n_chasis, n_motor, marca, servicio, clase, combustible])
        - n_own)::INT AS n_filled
FROM filled
