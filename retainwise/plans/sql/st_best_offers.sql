WITH c AS (
  SELECT customer_unique_id, anchor_date, offer_type, expected_value, offer_cost,
         CASE WHEN offer_cost = 0 THEN NULL ELSE expected_value / offer_cost END AS ev_per_cost,
         ROW_NUMBER() OVER (PARTITION BY customer_unique_id, anchor_date
                            ORDER BY expected_value DESC, offer_cost ASC, offer_type ASC) AS rn
  FROM st_expected_value
  WHERE expected_value > 0 AND offer_type <> 'no_offer')
SELECT customer_unique_id, anchor_date, offer_type, expected_value, offer_cost, ev_per_cost FROM c WHERE rn = 1
