WITH permits AS ${permit_periods}, shared AS (
  SELECT a.placa, a.ruc AS ruc_a, b.ruc AS ruc_b, greatest(a.first_day, b.first_day) AS since,
         unnest(range(least(a.last_day, b.last_day, DATE '2024-12-31') - since + 1))::INT AS day_no
  FROM permits a JOIN permits b ON a.placa = b.placa AND a.ruc < b.ruc
)
SELECT placa, ruc_a, ruc_b, min(since + day_no) AS first_date, max(since + day_no) AS last_date,
       count(DISTINCT since + day_no) AS n_days
FROM shared
GROUP BY placa, ruc_a, ruc_b
