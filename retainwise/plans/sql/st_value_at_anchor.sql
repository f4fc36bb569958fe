WITH own AS (
  SELECT a.customer_unique_id, a.anchor_date, a.customer_type,
         COUNT(s.order_id) AS n_pre,
         CAST(SUM(s.value_dec) AS DOUBLE) / NULLIF(COUNT(s.order_id), 0) AS own_mean
  FROM st_anchors a
  LEFT JOIN st_spine_base s
    ON s.customer_unique_id = a.customer_unique_id AND s.order_date <= a.anchor_date
  GROUP BY a.customer_unique_id, a.anchor_date, a.customer_type),
v AS (
  SELECT own.*, n.avg_next_order_value,
         CASE WHEN n_pre >= {min_orders} THEN own_mean ELSE n.avg_next_order_value END AS expected
  FROM own LEFT JOIN st_avg_next_order_value n ON n.customer_type = own.customer_type)
SELECT customer_unique_id, anchor_date, customer_type,
       CAST(n_pre AS BIGINT) AS n_orders_pre_anchor,
       own_mean AS avg_order_value_pre_anchor,
       avg_next_order_value,
       expected AS expected_order_value_at_anchor,
       CAST(CASE WHEN n_pre >= {min_orders} THEN 0 ELSE 1 END AS INTEGER) AS used_value_fallback,
       CAST({margin} AS DOUBLE) * expected AS expected_profit_at_anchor
FROM v
