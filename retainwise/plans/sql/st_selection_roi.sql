SELECT n_selected AS n_selected_rows, total_ev, total_cost, roi AS roi_ev_per_cost FROM st_budget_summary
