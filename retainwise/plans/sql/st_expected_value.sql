SELECT c.customer_unique_id, c.anchor_date, c.offer_type, p.p0_60d_final, p.p1_60d, p.delta_p,
       c.expected_order_value_safe, c.offer_cost,
       p.delta_p * c.expected_order_value_safe AS incremental_revenue,
       p.delta_p * c.expected_order_value_safe - c.offer_cost AS expected_value,
       (p.delta_p * c.expected_order_value_safe - c.offer_cost) > 0 AS is_positive_ev
FROM st_anchor_options c
LEFT JOIN st_option_chances p
  ON p.customer_unique_id = c.customer_unique_id AND p.anchor_date = c.anchor_date AND p.offer_type = c.offer_type
