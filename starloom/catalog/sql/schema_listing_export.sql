WITH paragraphs AS (
  SELECT table_catalog, table_key,
         ['Tabla: ' || table_key]
           || ['  - ' || c.column_name || ' (' || c.data_type || ') nullable=' || c.is_nullable
               FOR c IN column_list]
           || [''] AS lines
  FROM ${catalog_inventory}
)
SELECT table_catalog, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT table_catalog, flatten(list(lines ORDER BY table_key)) AS lines
      FROM paragraphs GROUP BY table_catalog)
