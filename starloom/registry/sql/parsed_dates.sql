SELECT row_id, fecha_resolucion, vigencia_hasta, fecha_corte FROM ${cleaned_rows}
