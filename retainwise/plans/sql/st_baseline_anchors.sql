SELECT DISTINCT customer_unique_id, anchor_date, p0_60d_final FROM st_expected_value
