SELECT is_selected, MIN(ev_per_cost) AS min_eff, AVG(ev_per_cost) AS avg_eff, MAX(ev_per_cost) AS max_eff,
       quantile_cont(ev_per_cost, 0.5) AS median_eff
FROM st_allocate_budget GROUP BY is_selected
