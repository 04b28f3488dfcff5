WITH vehicles AS (
  SELECT * FROM registry WHERE placa IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY placa ORDER BY row_id) = 1
), centred AS (
  SELECT placa, measure, clase, measured,
         median(measured) OVER (PARTITION BY clase, measure) AS class_median
  FROM vehicles UNPIVOT (measured FOR measure IN (carga_util, p_seco, p_bruto, largo, ancho, alto))
  WHERE clase IS NOT NULL AND isfinite(measured)
)
SELECT *, 0.6745 * (measured - class_median)
  / nullif(median(abs(measured - class_median)) OVER (PARTITION BY clase, measure), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
