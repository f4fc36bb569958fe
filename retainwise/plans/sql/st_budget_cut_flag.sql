SELECT decision_rank, CAST(CASE WHEN cumulative_cost <= total_budget THEN 1 ELSE 0 END AS INTEGER) AS within_budget
FROM st_budget_landscape
