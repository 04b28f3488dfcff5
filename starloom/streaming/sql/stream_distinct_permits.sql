SELECT DISTINCT ruc, placa, fecha_resolucion, vigencia_hasta, permiso_oper FROM ${cleaned_rows}
