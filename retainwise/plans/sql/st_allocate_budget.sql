SELECT customer_unique_id, anchor_date, offer_type, expected_value, ev_per_cost, offer_cost, cumulative_cost, is_selected
FROM st_allocation
