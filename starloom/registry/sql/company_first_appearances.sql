SELECT ruc, razon_social, min(row_id) AS row_id FROM registry GROUP BY ruc, razon_social
