SELECT is_selected, MIN(offer_cost) AS min_cost, AVG(offer_cost) AS avg_cost, MAX(offer_cost) AS max_cost,
       quantile_cont(offer_cost, 0.5) AS median_cost
FROM st_allocate_budget GROUP BY is_selected
