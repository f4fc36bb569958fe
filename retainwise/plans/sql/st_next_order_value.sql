SELECT customer_unique_id, customer_type, churn_flag, order_value AS next_order_value
FROM st_order_spine WHERE order_sequence = 2
