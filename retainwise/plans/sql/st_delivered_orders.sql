-- Distinct raw rows whose status is exactly the delivered status.
SELECT DISTINCT * FROM shop_orders WHERE order_status = '{status}'
