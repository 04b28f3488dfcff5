WITH permits AS ${permit_periods}, lapses AS (
  SELECT DISTINCT placa, last_day + 1 AS gap_start FROM permits p
  WHERE NOT EXISTS (FROM permits q
                    WHERE q.placa = p.placa AND p.last_day + 1 BETWEEN q.first_day AND q.last_day)
)
SELECT placa, gap_start, min(first_day) - 1 AS gap_end, min(first_day) - gap_start AS n_days
FROM lapses JOIN permits USING (placa)
WHERE first_day > gap_start
GROUP BY placa, gap_start
