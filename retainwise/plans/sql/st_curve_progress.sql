SELECT decision_rank, CAST(decision_rank AS DOUBLE) / (SELECT MAX(decision_rank) FROM st_budget_landscape) AS progress
FROM st_budget_landscape
