WITH steps AS (
  SELECT table_catalog, captured_at AS earlier,
         lead(captured_at) OVER (PARTITION BY table_catalog ORDER BY captured_at) AS later
  FROM (SELECT DISTINCT table_catalog, captured_at FROM info_columns)
  QUALIFY later IS NOT NULL
), sides AS (
  SELECT DISTINCT * FROM steps JOIN info_columns USING (table_catalog)
)
SELECT table_catalog, later AS captured_at, table_schema, table_name, column_name,
       CASE WHEN o.data_type IS NULL THEN 'added' WHEN n.data_type IS NULL THEN 'dropped'
            ELSE 'changed' END AS change,
       o.data_type AS old_type, o.is_nullable AS old_nullable,
       n.data_type AS new_type, n.is_nullable AS new_nullable
FROM (SELECT * FROM sides WHERE captured_at = earlier) o
FULL JOIN (SELECT * FROM sides WHERE captured_at = later) n
USING (table_catalog, later, table_schema, table_name, column_name)
WHERE o.data_type IS DISTINCT FROM n.data_type OR o.is_nullable IS DISTINCT FROM n.is_nullable
