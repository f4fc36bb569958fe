WITH r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY ev_per_cost DESC NULLS LAST, expected_value DESC,
                                        customer_unique_id ASC, anchor_date ASC) AS rk
  FROM st_allocate_budget WHERE is_selected)
SELECT CAST(r.rk AS INTEGER) AS rank, r.customer_unique_id, r.anchor_date, r.offer_type, r.expected_value, r.ev_per_cost,
       v.expected_order_value_at_anchor, e.p0_60d_final, e.p1_60d, e.delta_p, r.cumulative_cost
FROM r
LEFT JOIN st_expected_value e
  ON e.customer_unique_id = r.customer_unique_id AND e.anchor_date = r.anchor_date AND e.offer_type = r.offer_type
LEFT JOIN st_value_at_anchor v ON v.customer_unique_id = r.customer_unique_id AND v.anchor_date = r.anchor_date
WHERE r.rk <= 10
