SELECT row_id, fecha_resolucion::VARCHAR AS fecha_resolucion,
       vigencia_hasta::VARCHAR AS vigencia_hasta, fecha_corte::VARCHAR AS fecha_corte
FROM ${cleaned_rows}
