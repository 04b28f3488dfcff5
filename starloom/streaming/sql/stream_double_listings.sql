SELECT placa, fecha_corte, list(ruc ORDER BY ruc) AS rucs,
       list(since ORDER BY since)[2] AS conflict_at
FROM (SELECT placa, fecha_corte, ruc, min(received_at) AS since FROM ${cleaned_rows} GROUP BY ALL)
WHERE ruc IS NOT NULL AND fecha_corte IS NOT NULL AND regexp_matches(placa, '[1-9]')
GROUP BY placa, fecha_corte
HAVING count(*) > 1
