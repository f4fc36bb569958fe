SELECT decision_rank, customer_unique_id, anchor_date, offer_type,
       cumulative_cost / 10000.0 AS cumulative_cost_10k, cumulative_net_ev / 10000.0 AS cumulative_net_ev_10k,
       is_selected
FROM st_budget_landscape
