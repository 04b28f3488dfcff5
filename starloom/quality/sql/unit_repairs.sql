WITH cells AS (
  SELECT row_id, src_file, measure, measured,
         if(measure IN ('largo', 'ancho', 'alto'), 'cm', 'kg') AS unit
  FROM registry UNPIVOT (measured FOR measure IN (carga_util, p_seco, p_bruto, largo, ancho, alto))
)
SELECT *, measured / if(unit = 'cm', 100, 1000) AS repaired
FROM cells
WHERE if(unit = 'cm', measured > 50 AND repaired <= 50, measured > 200 AND repaired <= 200)
