SELECT ruc, placa, fecha_resolucion,
       first(permiso_oper ORDER BY fecha_corte, row_id) AS permiso_oper,
       last(vigencia_hasta ORDER BY fecha_corte, row_id) AS vigencia_hasta,
       count(DISTINCT [vigencia_hasta]) > 1 AS expiry_revised,
       min(fecha_corte) AS first_listed, max(fecha_corte) AS last_listed,
       count(DISTINCT fecha_corte) AS n_snapshots,
       (min(received_at)::DATE - fecha_resolucion)::INT AS days_to_first_report
FROM ${cleaned_rows}
WHERE ruc IS NOT NULL AND fecha_resolucion IS NOT NULL AND fecha_corte IS NOT NULL
  AND regexp_matches(placa, '[1-9]')
GROUP BY ruc, placa, fecha_resolucion
