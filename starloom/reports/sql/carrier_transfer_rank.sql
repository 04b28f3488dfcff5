WITH RECURSIVE flows AS MATERIALIZED ${vehicle_transfer_flows}, nodes AS MATERIALIZED (
  SELECT ruc, sum(gained)::BIGINT AS n_in, sum(given)::BIGINT AS n_out, count(*) OVER () AS n
  FROM (SELECT to_ruc AS ruc, n_transfers AS gained, 0 AS given FROM flows
        UNION ALL SELECT from_ruc, 0, n_transfers FROM flows)
  GROUP BY ruc
), ranks AS (
  SELECT 0 AS step, ruc, 1 / n AS score, n_in, n_out FROM nodes
  UNION ALL
  SELECT step + 1, ruc, 0.15 / n + 0.85 * (coalesce(inflow, 0) + stranded / n), n_in, n_out
  FROM (SELECT *, sum(if(n_out = 0, score, 0)) OVER () AS stranded, count(*) OVER () AS n
        FROM ranks)
  LEFT JOIN (SELECT to_ruc, sum(score * n_transfers / n_out) AS inflow
             FROM ranks JOIN flows ON from_ruc = ruc GROUP BY to_ruc) ON to_ruc = ruc
  WHERE step < 20
)
SELECT ruc, score, n_in, n_out FROM ranks WHERE step = 20
