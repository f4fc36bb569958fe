WITH s AS (SELECT COUNT(*) FILTER (WHERE is_selected) AS sel, COUNT(*) AS n FROM st_allocate_budget)
SELECT CAST(sel AS BIGINT) AS selected_customers, CAST(n AS BIGINT) AS total_customers,
       CASE WHEN n = 0 THEN NULL ELSE CAST(sel AS DOUBLE) / n END AS pct_selected
FROM s
