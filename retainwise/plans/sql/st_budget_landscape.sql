WITH best AS (
  SELECT customer_unique_id, anchor_date, offer_type, offer_cost, expected_value AS net_ev,
         p0_60d_final, p1_60d, delta_p, expected_order_value_safe,
         ROW_NUMBER() OVER (PARTITION BY customer_unique_id, anchor_date
                            ORDER BY expected_value DESC NULLS LAST, offer_cost ASC, offer_type ASC) AS rn
  FROM st_expected_value WHERE offer_type <> 'no_offer'),
r AS (
  SELECT *, ROW_NUMBER() OVER w AS decision_rank,
         SUM(CAST(floor(offer_cost * 1000000.0 + 0.5) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cc,
         SUM(CAST(floor(net_ev * 1000000.0 + 0.5) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ce
  FROM best WHERE rn = 1
  WINDOW w AS (ORDER BY net_ev DESC NULLS LAST, offer_cost ASC, customer_unique_id ASC, anchor_date ASC))
SELECT customer_unique_id, anchor_date, offer_type, offer_cost, net_ev, p0_60d_final, p1_60d, delta_p,
       expected_order_value_safe, CAST(rn AS INTEGER) AS rn, CAST(decision_rank AS BIGINT) AS decision_rank,
       CAST(cc AS DOUBLE) / 1000000.0 AS cumulative_cost, CAST(ce AS DOUBLE) / 1000000.0 AS cumulative_net_ev,
       CAST({budget} AS DOUBLE) AS total_budget,
       (cc <= {budget_micro} AND net_ev > 0) AS is_selected
FROM r
