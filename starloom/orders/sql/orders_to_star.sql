WITH firsts AS (
  SELECT *,
         min(o_orderkey) OVER (PARTITION BY o_custkey) AS customer,
         first(o_orderpriority) OVER (PARTITION BY o_custkey ORDER BY o_orderkey) AS first_priority,
         min(o_orderkey) OVER (PARTITION BY o_orderstatus, o_orderpriority) AS state,
         min(o_orderkey) FILTER (o_orderdate IS NOT NULL)
           OVER (PARTITION BY o_orderdate::DATE) AS day
  FROM orders
)
SELECT o_orderkey, dense_rank() OVER (ORDER BY customer) AS id_customer,
       dense_rank() OVER (ORDER BY state) AS id_state,
       if(day IS NULL, NULL, dense_rank() OVER (ORDER BY day NULLS LAST)) AS id_day,
       first_priority, year(o_orderdate) AS order_year, month(o_orderdate) AS order_month,
       o_totalprice
FROM firsts
