SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS n_rows,
       count(*) - count(placa) AS n_no_plate, count(*) - count(combustible) AS n_no_fuel,
       count(*) - count(permiso_oper) AS n_no_reason, count(*) - count(fecha_corte) AS n_no_cutoff,
       count(*) FILTER (received_at::DATE - fecha_corte > 60) AS n_late,
       max(received_at::DATE - fecha_corte) AS max_delay
FROM ${cleaned_rows}
GROUP BY week_start
