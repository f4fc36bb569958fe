WITH agg AS (
  SELECT a.customer_unique_id, a.anchor_date, a.customer_type, a.churn_flag,
         CAST(SUM(s.freight_dec) AS DOUBLE) / NULLIF(COUNT(s.freight_dec), 0) AS avg_freight
  FROM st_anchors a
  LEFT JOIN st_spine_base s
    ON s.customer_unique_id = a.customer_unique_id AND s.order_date <= a.anchor_date
  GROUP BY a.customer_unique_id, a.anchor_date, a.customer_type, a.churn_flag)
SELECT *,
       CASE WHEN avg_freight IS NULL THEN 'Unknown'
            WHEN avg_freight = 0 THEN 'Free'
            WHEN avg_freight <= 10 THEN '0-10'
            WHEN avg_freight <= 20 THEN '10-20'
            WHEN avg_freight <= 30 THEN '20-30'
            WHEN avg_freight <= 50 THEN '31-50'
            WHEN avg_freight <= 100 THEN '51-100'
            ELSE '100+' END AS avg_freight_bucket
FROM agg
