-- Every non-null id of the stored fact, with its column's name.
SELECT id_column, id
FROM hecho_vehiculo_carga UNPIVOT (id FOR id_column IN (COLUMNS(* EXCLUDE (permiso_oper))))
