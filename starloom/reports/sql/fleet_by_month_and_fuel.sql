SELECT (3 - bit_count(grouping(anio, mes, combustible)))::INT AS depth, anio, mes, combustible,
       count(*) AS n_rows, count(DISTINCT placa) AS n_vehicles, count(DISTINCT ruc) AS n_companies
FROM ${warehouse_flatten}
GROUP BY ROLLUP (anio, mes, combustible)
HAVING count(*) > 0
