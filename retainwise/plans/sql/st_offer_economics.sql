SELECT customer_unique_id, anchor_date, offer_type, offer_cost AS expected_cost,
       incremental_revenue AS expected_gain, expected_value AS net_ev,
       p0_60d_final, p1_60d, delta_p, expected_order_value_safe
FROM st_expected_value WHERE offer_type <> 'no_offer'
