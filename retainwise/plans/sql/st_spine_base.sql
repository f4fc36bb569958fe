-- Delivered orders with an account, at least one line and a dated person.
SELECT d.order_id, d.order_date, a.customer_unique_id, t.value_dec, t.freight_dec,
       CAST(c.recency_days > {churn_days} AS INTEGER) AS churn_flag,
       IF(c.num_orders > 1, 'Repeat Customer', 'One-time Buyer') AS customer_type
FROM st_delivered_keys d
JOIN buyer_accounts a ON a.customer_id = d.customer_id
JOIN st_order_totals_exact t ON t.order_id = d.order_id
JOIN st_customer_facts c ON c.customer_unique_id = a.customer_unique_id
