-- Every distinct date cell of the registry, with the day it names.
SELECT cell,
       CASE WHEN NOT starts_with(cell, '0000') AND regexp_full_match(
                cell, '\d{8}(\.0)?|\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(left(replace(cell, '-', ''), 8), '%Y%m%d')::DATE END AS day
FROM (SELECT DISTINCT unnest([fecha_resolucion, vigencia_hasta, fecha_de_corte]) AS cell
      FROM registry)
