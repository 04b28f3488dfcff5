WITH latest AS (
  SELECT DISTINCT * FROM info_tables
  QUALIFY captured_at = max(captured_at) OVER (PARTITION BY table_catalog)
)
SELECT table_catalog, 'public.' || table_name AS table_key,
       coalesce(list(struct_pack(column_name, data_type, is_nullable)
                     ORDER BY ordinal_position, column_name) FILTER (column_name IS NOT NULL),
                []) AS column_list
FROM latest
LEFT JOIN (SELECT DISTINCT * FROM info_columns)
USING (table_catalog, captured_at, table_schema, table_name)
WHERE table_schema = 'public' AND table_type = 'BASE TABLE'
GROUP BY table_catalog, table_name
