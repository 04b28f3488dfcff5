WITH offered AS (
  SELECT placa, anio_fab, n_chasis, n_motor, marca, servicio, clase,
         min(row_id) OVER (PARTITION BY placa) AS first_row
  FROM ${cleaned_rows}
  WHERE placa IS NOT NULL
  QUALIFY 1 = row_number()
    OVER (PARTITION BY placa ORDER BY fecha_corte DESC NULLS LAST, row_id DESC)
), stored AS (
  SELECT DISTINCT * FROM dim_vehiculo
), ids AS (
  SELECT id_vehiculo FROM stored UNION ALL SELECT id_vehiculo FROM hecho_vehiculo_carga
)
SELECT *, 'unchanged' AS action FROM stored ANTI JOIN offered USING (placa)
UNION ALL
SELECT id_vehiculo, o.* EXCLUDE (first_row),
       if((s.anio_fab, s.n_chasis, s.n_motor, s.marca, s.servicio, s.clase) IS DISTINCT FROM
          (o.anio_fab, o.n_chasis, o.n_motor, o.marca, o.servicio, o.clase), 'updated', 'unchanged')
FROM stored s JOIN offered o ON o.placa = s.placa
UNION ALL
SELECT (SELECT coalesce(max(id_vehiculo), 0) FROM ids) + row_number() OVER (ORDER BY first_row),
       * EXCLUDE (first_row), 'inserted'
FROM offered ANTI JOIN stored USING (placa)
