SELECT offer_type, CAST(COUNT(*) AS BIGINT) AS count_selected, AVG(offer_cost) AS avg_cost, AVG(expected_value) AS avg_ev
FROM st_allocate_budget WHERE is_selected GROUP BY offer_type
