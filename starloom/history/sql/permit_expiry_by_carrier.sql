WITH latest AS (
  SELECT * FROM ${cleaned_rows} QUALIFY fecha_corte = max(fecha_corte) OVER ()
), plates AS (
  SELECT ruc, placa, fecha_corte AS as_of,
         first(vigencia_hasta ORDER BY vigencia_hasta DESC NULLS FIRST) AS ends
  FROM latest WHERE ruc IS NOT NULL AND placa IS NOT NULL GROUP BY ALL
)
SELECT ruc, as_of, count(*) FILTER (ends < as_of) AS n_expired,
       count(*) FILTER (ends BETWEEN as_of AND as_of + 90) AS n_due,
       count(*) FILTER (ends > as_of + 90) AS n_later, count(*) FILTER (ends IS NULL) AS n_open,
       min(ends) FILTER (ends >= as_of) AS next_expiry
FROM plates
GROUP BY ruc, as_of
