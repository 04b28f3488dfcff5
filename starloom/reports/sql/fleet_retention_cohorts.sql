WITH listed AS (
  SELECT placa, fecha_corte, min(fecha_corte) OVER (PARTITION BY placa) AS cohort FROM ${listings}
)
SELECT cohort, fecha_corte, cohort_size, count(placa) AS n_listed,
       count(placa) / cohort_size AS retention
FROM (SELECT cohort, count(DISTINCT placa) AS cohort_size FROM listed GROUP BY cohort)
JOIN (SELECT DISTINCT fecha_corte FROM listed) ON fecha_corte >= cohort
LEFT JOIN listed USING (cohort, fecha_corte)
GROUP BY cohort, fecha_corte, cohort_size
