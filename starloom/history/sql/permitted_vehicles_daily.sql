SELECT DATE '2023-01-01' + day_no::INT AS on_date, servicio,
       count(DISTINCT placa)
         FILTER (DATE '2023-01-01' + day_no::INT BETWEEN first_day AND last_day) AS n_vehicles
FROM (SELECT *, unnest(range(731)) AS day_no FROM ${permit_periods})
GROUP BY day_no, servicio
