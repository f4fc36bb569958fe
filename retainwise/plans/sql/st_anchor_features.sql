SELECT a.customer_unique_id, a.anchor_date, a.customer_type, a.churn_flag,
       f.avg_freight, f.avg_freight_bucket, b.p0_60d_final, b.used_fallback,
       v.n_orders_pre_anchor, v.expected_order_value_at_anchor, v.used_value_fallback,
       o.repurchased_60d, o.orders_60d, o.revenue_60d, o.days_to_next_order
FROM st_anchors a
JOIN st_freight_at_anchor f ON f.customer_unique_id = a.customer_unique_id AND f.anchor_date = a.anchor_date
JOIN st_customer_baseline b ON b.customer_unique_id = a.customer_unique_id AND b.anchor_date = a.anchor_date
JOIN st_value_at_anchor v ON v.customer_unique_id = a.customer_unique_id AND v.anchor_date = a.anchor_date
JOIN st_outcomes_60d o ON o.customer_unique_id = a.customer_unique_id AND o.anchor_date = a.anchor_date
