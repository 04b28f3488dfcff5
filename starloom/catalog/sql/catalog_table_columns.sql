SELECT table_catalog, captured_at,
       row_number() OVER (PARTITION BY table_catalog, captured_at
                          ORDER BY ordinal_position, column_name) AS column_no,
       column_name, data_type, is_nullable
FROM (SELECT DISTINCT * FROM info_columns)
WHERE table_schema = 'public' AND table_name = 'dim_vehiculo'
