WITH observations AS (
  SELECT row_id,
         unnest(['placa', 'placa', 'placa', 'placa', 'placa', 'placa', 'placa',
                 'ruc', 'razon_social', 'n_chasis']) AS key_column,
         unnest(['anio_fab', 'n_chasis', 'n_motor', 'marca', 'tipo_servicio', 'clase', 'ruc',
                 'razon_social', 'ruc', 'placa']) AS attribute,
         unnest([placa, placa, placa, placa, placa, placa, placa,
                 ruc, razon_social, n_chasis]) AS key,
         unnest([(if(isnan(anio_fab), NULL, anio_fab) + 0)::VARCHAR, n_chasis, n_motor, marca,
                 tipo_servicio, clase, ruc, razon_social, ruc, placa]) AS seen
  FROM registry
), judged AS (
  SELECT *, count(DISTINCT [seen]) OVER (PARTITION BY key_column, attribute, key) AS n_values,
         first(seen) OVER (PARTITION BY key_column, attribute, key ORDER BY row_id) AS kept
  FROM observations
)
SELECT key_column, attribute, count(DISTINCT key) AS n_keys,
       count(DISTINCT key) FILTER (n_values > 1) AS n_conflicting_keys,
       max(if(key IS NULL, 0, n_values)) AS max_values,
       count(key) FILTER (seen IS DISTINCT FROM kept) AS n_rows_lost
FROM judged
GROUP BY key_column, attribute
