WITH r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY ev_per_cost DESC NULLS LAST, expected_value DESC,
                                        customer_unique_id ASC, anchor_date ASC) AS rk
  FROM st_allocate_budget WHERE is_selected)
SELECT CAST(rk AS INTEGER) AS rank, customer_unique_id, anchor_date, offer_type, offer_cost, expected_value,
       ev_per_cost, cumulative_cost
FROM r WHERE rk <= 20
