-- Exact mean of each type's second-order values.
SELECT s.customer_type, CAST(SUM(b.value_dec) AS DOUBLE) / COUNT(*) AS avg_next_order_value
FROM st_order_spine s JOIN st_spine_base b ON b.order_id = s.order_id
WHERE s.order_sequence = 2
GROUP BY s.customer_type
