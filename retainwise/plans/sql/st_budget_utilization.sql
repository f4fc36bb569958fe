WITH s AS (SELECT SUM(CASE WHEN is_selected THEN offer_cost END) AS spent FROM st_allocate_budget)
SELECT spent, CAST({budget} AS DOUBLE) - spent AS remaining FROM s
