SELECT ruc,
       first(razon_social ORDER BY razon_social IS NULL, n DESC, first_row) AS master_name,
       max(if(razon_social IS NULL, 0, n)) AS master_rows,
       count(razon_social) AS n_spellings, sum(n)::BIGINT AS n_rows
FROM (SELECT ruc, razon_social, count(*) AS n, min(row_id) AS first_row FROM registry GROUP BY ALL)
WHERE ruc IS NOT NULL
GROUP BY ruc
