-- The distinct permits of real plates that do not end before they start.
SELECT DISTINCT placa, ruc, servicio, fecha_resolucion AS first_day,
       coalesce(vigencia_hasta, DATE '9999-12-31') AS last_day
FROM ${cleaned_rows}
WHERE regexp_matches(placa, '[1-9]') AND first_day <= last_day
