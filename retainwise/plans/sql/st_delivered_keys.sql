-- Distinct delivered orders with their calendar delivery date.
SELECT DISTINCT order_id, customer_id, CAST(order_delivered_customer_date AS DATE) AS order_date
FROM shop_orders
WHERE order_status = '{status}'
