-- Dated persons with days from their last delivery to the latest delivery of any delivered order.
SELECT customer_unique_id, num_orders, first_order_date, last_order_date,
       CAST((SELECT MAX(order_date) FROM st_delivered_keys) - last_order_date AS INTEGER) AS recency_days
FROM st_customer_order_summary
WHERE last_order_date IS NOT NULL
