SELECT row_id, fecha_corte, year(fecha_corte) AS anio, month(fecha_corte) AS mes
FROM ${cleaned_rows}
