SELECT *, row_number() OVER (PARTITION BY table_catalog, captured_at ORDER BY table_name) table_no
FROM (SELECT DISTINCT table_catalog, captured_at, table_name FROM info_tables
      WHERE table_schema = 'public' AND table_type = 'BASE TABLE')
