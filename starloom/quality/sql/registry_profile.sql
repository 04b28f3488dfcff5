WITH texts AS (
  SELECT ruc, razon_social, placa, n_chasis, n_motor, marca, tipo_servicio, clase, combustible,
         fecha_resolucion, vigencia_hasta, fecha_de_corte, motivo_habilitac
  FROM registry
), numbers AS (
  SELECT anio_fab, n_ejes, n_asientos, n_llantas, carga_util, p_seco, p_bruto, largo, ancho, alto
  FROM registry
), counts AS (
  SELECT column_name, word, NULL::DOUBLE AS number, word IS NOT NULL AS filled, count(*) AS n
  FROM texts UNPIVOT INCLUDE NULLS (word FOR column_name IN (COLUMNS(*))) GROUP BY ALL
  UNION ALL
  SELECT column_name, NULL, if(isnan(cell), NULL, cell), isnan(cell) IS FALSE, count(*)
  FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))) GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS n_rows, sum(if(filled, 0, n))::BIGINT AS n_null,
       count(*) FILTER (filled) AS n_distinct, max(if(filled, n, 0)) AS top_count,
       first(word ORDER BY n DESC, word) FILTER (filled) AS top_value,
       max(length(word)) AS max_length, min(number) AS min_value, max(number) AS max_value
FROM counts
GROUP BY column_name
