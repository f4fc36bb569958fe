SELECT customer_type, CAST(SUM(value_dec) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM st_spine_base GROUP BY customer_type
