-- Per budget of the sweep: the allocation prefix before the first rank whose running cost exceeds it.
WITH budgets(budget) AS (VALUES (1000.0::DOUBLE), (2500.0::DOUBLE), (5000.0::DOUBLE), (10000.0::DOUBLE), (20000.0::DOUBLE), (50000.0::DOUBLE)),
a AS (
  SELECT allocation_rank,
         CAST(floor(cumulative_cost * 1000000.0 + 0.5) AS BIGINT) AS cum_m,
         CAST(floor(offer_cost * 1000000.0 + 0.5) AS BIGINT) AS cost_m,
         CAST(floor(expected_value * 1000000.0 + 0.5) AS BIGINT) AS ev_m
  FROM st_allocation),
cut AS (
  SELECT b.budget, MIN(a.allocation_rank) FILTER (WHERE a.cum_m > CAST(floor(b.budget * 1000000.0 + 0.5) AS BIGINT)) AS first_over
  FROM budgets b LEFT JOIN a ON TRUE GROUP BY b.budget),
sel AS (
  SELECT c.budget, COUNT(a.allocation_rank) AS n, SUM(a.cost_m) AS cost_m, SUM(a.ev_m) AS ev_m
  FROM cut c LEFT JOIN a ON (c.first_over IS NULL OR a.allocation_rank < c.first_over)
  GROUP BY c.budget)
SELECT budget, CAST(n AS BIGINT) AS n_selected,
       CAST(COALESCE(cost_m, 0) AS DOUBLE) / 1000000.0 AS total_cost,
       CAST(COALESCE(ev_m, 0) AS DOUBLE) / 1000000.0 AS total_net_ev,
       CASE WHEN COALESCE(cost_m, 0) = 0 THEN NULL
            ELSE (CAST(ev_m AS DOUBLE) / 1000000.0) / (CAST(cost_m AS DOUBLE) / 1000000.0) END AS roi
FROM sel
