WITH d AS (SELECT DISTINCT * FROM shop_orders),
dl AS (SELECT * FROM d WHERE order_status = '{status}')
SELECT 'shop_orders' AS table_name, 'rows' AS check_name, CAST(COUNT(*) AS BIGINT) AS n FROM shop_orders
UNION ALL SELECT 'shop_orders', 'repeated_rows', (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM d)
UNION ALL SELECT 'shop_orders', 'conflicting_ids', COUNT(*) FROM (SELECT order_id FROM d GROUP BY order_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'shop_orders', 'delivered_without_date', COUNT(*) FROM dl WHERE order_delivered_customer_date IS NULL
UNION ALL SELECT 'shop_orders', 'status_variants', COUNT(*) FROM d WHERE lower(trim(order_status)) = '{status}' AND order_status <> '{status}'
UNION ALL SELECT 'shop_orders', 'delivered_without_account', COUNT(*) FROM dl WHERE customer_id NOT IN (SELECT customer_id FROM buyer_accounts WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'shop_orders', 'delivered_without_lines', COUNT(*) FROM dl WHERE order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
UNION ALL SELECT 'buyer_accounts', 'rows', COUNT(*) FROM buyer_accounts
UNION ALL SELECT 'buyer_accounts', 'repeated_customer_ids', COUNT(*) FROM (SELECT customer_id FROM buyer_accounts GROUP BY customer_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'order_lines', 'rows', COUNT(*) FROM order_lines
UNION ALL SELECT 'order_lines', 'repeated_rows', (SELECT COUNT(*) FROM order_lines) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL SELECT 'order_lines', 'orphan_lines', COUNT(*) FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_lines', 'null_freight', COUNT(*) FROM order_lines WHERE freight_value IS NULL
UNION ALL SELECT 'order_lines', 'negative_freight', COUNT(*) FROM order_lines WHERE freight_value < 0
UNION ALL SELECT 'order_lines', 'zero_freight', COUNT(*) FROM order_lines WHERE freight_value = 0
