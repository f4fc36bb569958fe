-- Exact decimal sums per order id; repeated lines count each time.
SELECT order_id, SUM(price) AS value_dec, SUM(freight_value) AS freight_dec
FROM order_lines
GROUP BY order_id
