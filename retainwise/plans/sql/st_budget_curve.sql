SELECT customer_unique_id, anchor_date, offer_type, offer_cost, expected_value AS net_ev, ev_per_cost,
       cumulative_cost, cumulative_net_ev, is_selected
FROM st_allocation
