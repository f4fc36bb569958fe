-- Per person: distinct delivered orders, first and last dates, distinct active months.
SELECT a.customer_unique_id,
       CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS num_orders,
       MIN(d.order_date) AS first_order_date,
       MAX(d.order_date) AS last_order_date,
       CAST(COUNT(DISTINCT date_trunc('month', d.order_date)) AS BIGINT) AS active_months
FROM st_delivered_keys d
JOIN buyer_accounts a ON a.customer_id = d.customer_id
GROUP BY a.customer_unique_id
