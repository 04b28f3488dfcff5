SELECT fecha_corte, grouping(clase, servicio, combustible)::INT AS rolled_up,
       clase, servicio, combustible, count(*) AS n_rows,
       sum(carga_util) FILTER (isfinite(carga_util)) AS total_carga_util,
       avg(p_bruto) FILTER (isfinite(p_bruto)) AS mean_p_bruto
FROM ${warehouse_flatten}
GROUP BY fecha_corte, CUBE (clase, servicio, combustible)
