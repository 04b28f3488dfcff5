SELECT row_number() OVER (ORDER BY min(row_id)) AS id_empresa, ruc, razon_social
FROM registry
GROUP BY ruc, razon_social
