WITH p AS (
  SELECT customer_unique_id, AVG(expected_cost) AS avg_cost, AVG(expected_gain) AS avg_gain
  FROM st_offer_economics GROUP BY customer_unique_id)
SELECT customer_unique_id, avg_cost, avg_gain, avg_gain - avg_cost AS gap,
       CASE WHEN avg_gain - avg_cost > 0 THEN 'Positive EV' ELSE 'Negative EV' END AS ev_flag
FROM p
