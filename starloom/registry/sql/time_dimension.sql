SELECT row_number() OVER (ORDER BY min(row_id)) AS id_tiempo,
       fecha_resolucion, vigencia_hasta, fecha_corte,
       year(fecha_corte) AS anio, month(fecha_corte) AS mes
FROM ${cleaned_rows}
GROUP BY fecha_resolucion, vigencia_hasta, fecha_corte
