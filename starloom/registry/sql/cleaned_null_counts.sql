SELECT column_name, null_count, n_rows
FROM (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(* EXCLUDE (row_id))) AS '\0'
      FROM ${clean_registry})
UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
WHERE null_count > 0
