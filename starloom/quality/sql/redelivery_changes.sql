WITH delivered AS (
  SELECT dense_rank() OVER (PARTITION BY src_file ORDER BY received_at)::INT AS delivery_no, *
  FROM ${cleaned_rows}
), own AS (
  SELECT * EXCLUDE (row_id, received_at) FROM delivered
), previous AS (
  SELECT * REPLACE (delivery_no + 1 AS delivery_no) FROM own
), differences AS (
  SELECT src_file, delivery_no, true AS added FROM (FROM own EXCEPT ALL FROM previous)
  UNION ALL
  SELECT src_file, delivery_no, false FROM (FROM previous EXCEPT ALL FROM own)
)
SELECT src_file, received_at, delivery_no,
       count(*) FILTER (added) AS n_added, count(*) FILTER (NOT added) AS n_dropped
FROM (SELECT DISTINCT src_file, received_at, delivery_no FROM delivered WHERE delivery_no > 1)
LEFT JOIN differences USING (src_file, delivery_no)
GROUP BY src_file, received_at, delivery_no
