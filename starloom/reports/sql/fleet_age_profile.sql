SELECT fecha_corte, clase, count(*) AS n_vehicles, count(age) AS n_aged, avg(age) AS mean_age,
       list(age ORDER BY age NULLS LAST)[(count(age) + 1) // 2] AS median_age,
       list(age ORDER BY age NULLS LAST)[(9 * count(age) + 9) // 10] AS p90_age
FROM (SELECT *, year(fecha_corte) - anio_fab AS years, if(years BETWEEN 0 AND 100, years, NULL) age
      FROM ${listings})
GROUP BY fecha_corte, clase
