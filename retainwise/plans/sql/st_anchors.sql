-- The second-latest dated spine row per person, kept if the horizon fits before the latest spine date.
WITH dated AS (SELECT * FROM st_spine_base WHERE order_date IS NOT NULL),
ranked AS (
  SELECT customer_unique_id, customer_type, churn_flag, order_date,
         ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY order_date DESC) AS rn
  FROM dated)
SELECT customer_unique_id, customer_type, churn_flag, order_date AS anchor_date
FROM ranked
WHERE rn = {anchor_rank}
  AND order_date <= CAST((SELECT MAX(order_date) FROM dated) - INTERVAL {horizon_days} DAY AS DATE)
