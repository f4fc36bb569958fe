SELECT is_selected, MIN(expected_value) AS min_ev, AVG(expected_value) AS avg_ev, MAX(expected_value) AS max_ev,
       quantile_cont(expected_value, 0.5) AS median_ev
FROM st_allocate_budget GROUP BY is_selected
