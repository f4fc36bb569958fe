-- Allocation order with exact running totals in millionths and the prefix budget cut.
WITH r AS (
  SELECT *,
         ROW_NUMBER() OVER w AS allocation_rank,
         SUM(CAST(floor(offer_cost * 1000000.0 + 0.5) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_cost_m,
         SUM(CAST(floor(expected_value * 1000000.0 + 0.5) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_ev_m
  FROM st_best_offers
  WINDOW w AS (ORDER BY ev_per_cost DESC NULLS LAST, expected_value DESC, customer_unique_id ASC, anchor_date ASC)),
cut AS (SELECT MIN(allocation_rank) AS first_over FROM r WHERE cum_cost_m > {budget_micro})
SELECT r.customer_unique_id, r.anchor_date, r.offer_type, r.expected_value, r.ev_per_cost, r.offer_cost,
       CAST(r.cum_cost_m AS DOUBLE) / 1000000.0 AS cumulative_cost,
       CAST(r.cum_ev_m AS DOUBLE) / 1000000.0 AS cumulative_net_ev,
       (r.cum_cost_m <= {budget_micro} AND (cut.first_over IS NULL OR r.allocation_rank < cut.first_over)) AS is_selected,
       CAST(r.allocation_rank AS BIGINT) AS allocation_rank
FROM r CROSS JOIN cut
