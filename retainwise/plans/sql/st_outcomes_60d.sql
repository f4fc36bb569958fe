WITH agg AS (
  SELECT a.customer_unique_id, a.anchor_date,
         COUNT(s.order_id) AS n, SUM(s.value_dec) AS v, SUM(s.freight_dec) AS f, MIN(s.order_date) AS first_d
  FROM st_anchors a
  LEFT JOIN st_spine_base s
    ON s.customer_unique_id = a.customer_unique_id
   AND s.order_date > a.anchor_date
   AND s.order_date <= CAST(a.anchor_date + INTERVAL {horizon_days} DAY AS DATE)
  GROUP BY a.customer_unique_id, a.anchor_date)
SELECT customer_unique_id, anchor_date,
       CAST(CASE WHEN n > 0 THEN 1 ELSE 0 END AS INTEGER) AS repurchased_60d,
       CAST(n AS BIGINT) AS orders_60d,
       COALESCE(CAST(v AS DOUBLE), 0.0) AS revenue_60d,
       COALESCE(CAST(f AS DOUBLE), 0.0) AS freight_60d,
       CAST({margin} AS DOUBLE) * COALESCE(CAST(v AS DOUBLE), 0.0) AS profit_60d,
       CAST(first_d - anchor_date AS INTEGER) AS days_to_next_order
FROM agg
