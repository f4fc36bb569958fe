SELECT a.offer_type, f.avg_freight_bucket, CAST(COUNT(*) AS BIGINT) AS n_customers,
       SUM(a.expected_value) AS total_net_ev, SUM(a.offer_cost) AS total_cost
FROM st_allocate_budget a
JOIN st_freight_at_anchor f ON f.customer_unique_id = a.customer_unique_id AND f.anchor_date = a.anchor_date
WHERE a.is_selected
GROUP BY a.offer_type, f.avg_freight_bucket
