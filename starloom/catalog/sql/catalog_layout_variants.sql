SELECT table_key,
       row_number() OVER (PARTITION BY table_key ORDER BY count(*) DESC, min(table_catalog))
         AS variant_no,
       len(column_list) AS n_columns, count(*) AS n_databases, min(table_catalog) AS first_database,
       count(*) / sum(count(*)) OVER (PARTITION BY table_key) AS share
FROM ${catalog_inventory}
GROUP BY table_key, column_list
