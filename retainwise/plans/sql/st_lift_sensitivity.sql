-- Per lift scale: every assumed lift multiplied by the scale, best positive offer per anchor, prefix allocation.
WITH scales(lift_scale) AS (VALUES (0.5::DOUBLE), (0.75::DOUBLE), (1.0::DOUBLE), (1.5::DOUBLE), (2.0::DOUBLE), (3.0::DOUBLE)),
o AS (
  SELECT s.lift_scale, p.customer_unique_id, p.anchor_date, p.offer_type, c.offer_cost, p.p0_60d_final,
         c.expected_order_value_safe AS v,
         p.assumed_lift * s.lift_scale AS lift,
         p.p0_60d_final + p.assumed_lift * s.lift_scale AS raw
  FROM st_option_chances p
  JOIN st_anchor_options c
    ON c.customer_unique_id = p.customer_unique_id AND c.anchor_date = p.anchor_date AND c.offer_type = p.offer_type
  CROSS JOIN scales s
  WHERE p.offer_type <> 'no_offer'),
e AS (
  SELECT lift_scale, customer_unique_id, anchor_date, offer_type, offer_cost,
         (CASE WHEN raw >= 0 AND raw <= 1 THEN lift
               ELSE (CASE WHEN raw > 1 THEN 1.0 WHEN raw < 0 THEN 0.0 ELSE raw END) - p0_60d_final END) * v
           - offer_cost AS expected_value
  FROM o),
b AS (
  SELECT *, CASE WHEN offer_cost = 0 THEN NULL ELSE expected_value / offer_cost END AS ev_per_cost,
         ROW_NUMBER() OVER (PARTITION BY lift_scale, customer_unique_id, anchor_date
                            ORDER BY expected_value DESC, offer_cost ASC, offer_type ASC) AS rn
  FROM e WHERE expected_value > 0),
r AS (
  SELECT lift_scale, expected_value, offer_cost,
         ROW_NUMBER() OVER w AS rnk,
         SUM(CAST(floor(offer_cost * 1000000.0 + 0.5) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_m
  FROM b WHERE rn = 1
  WINDOW w AS (PARTITION BY lift_scale
               ORDER BY ev_per_cost DESC NULLS LAST, expected_value DESC, customer_unique_id ASC, anchor_date ASC)),
cut AS (SELECT lift_scale, MIN(rnk) FILTER (WHERE cum_m > {budget_micro}) AS first_over FROM r GROUP BY lift_scale),
sel AS (
  SELECT r.*, (r.cum_m <= {budget_micro} AND (cut.first_over IS NULL OR r.rnk < cut.first_over)) AS is_selected
  FROM r JOIN cut ON cut.lift_scale = r.lift_scale),
agg AS (
  SELECT lift_scale, COUNT(*) AS n_candidates, COUNT(*) FILTER (WHERE is_selected) AS n_selected,
         SUM(CAST(floor(offer_cost * 1000000.0 + 0.5) AS BIGINT)) FILTER (WHERE is_selected) AS cost_m,
         SUM(CAST(floor(expected_value * 1000000.0 + 0.5) AS BIGINT)) FILTER (WHERE is_selected) AS ev_m
  FROM sel GROUP BY lift_scale)
SELECT s.lift_scale,
       CAST(COALESCE(a.n_candidates, 0) AS BIGINT) AS n_candidates,
       CAST(COALESCE(a.n_selected, 0) AS BIGINT) AS n_selected,
       CAST(COALESCE(a.cost_m, 0) AS DOUBLE) / 1000000.0 AS total_cost,
       CAST(COALESCE(a.ev_m, 0) AS DOUBLE) / 1000000.0 AS total_net_ev,
       CASE WHEN COALESCE(a.cost_m, 0) = 0 THEN NULL
            ELSE (CAST(a.ev_m AS DOUBLE) / 1000000.0) / (CAST(a.cost_m AS DOUBLE) / 1000000.0) END AS roi
FROM scales s LEFT JOIN agg a ON a.lift_scale = s.lift_scale
