WITH s AS (
  SELECT COUNT(*) FILTER (WHERE is_selected) AS n,
         SUM(CASE WHEN is_selected THEN expected_value END) AS ev,
         SUM(CASE WHEN is_selected THEN offer_cost END) AS cost
  FROM st_allocate_budget)
SELECT CAST(n AS BIGINT) AS n_selected, ev AS total_ev, cost AS total_cost,
       CASE WHEN cost = 0 THEN NULL ELSE ev / cost END AS roi
FROM s
