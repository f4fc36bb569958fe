-- Expected against actual order values, per tenth of anchors by expected value.
WITH both_sides AS (
  SELECT v.expected_order_value_at_anchor AS expected, v.used_value_fallback, o.repurchased_60d,
         o.revenue_60d / NULLIF(o.orders_60d, 0) AS actual,
         RANK() OVER (ORDER BY FLOOR(v.expected_order_value_at_anchor * 1e6 + 0.5)) - 1 AS n_lower,
         COUNT(*) OVER () AS n_all
  FROM st_value_at_anchor v JOIN st_outcomes_60d o USING (customer_unique_id, anchor_date))
SELECT CAST(1 + (10 * n_lower) // n_all AS INTEGER) AS tenth,
       COUNT(*) AS n_anchors,
       CAST(SUM(used_value_fallback) AS BIGINT) AS n_fallback,
       CAST(SUM(repurchased_60d) AS BIGINT) AS n_returned,
       AVG(expected) FILTER (WHERE repurchased_60d = 1) AS mean_expected,
       AVG(actual) FILTER (WHERE repurchased_60d = 1) AS mean_actual,
       AVG(ABS(expected - actual)) FILTER (WHERE repurchased_60d = 1) AS mean_abs_error
FROM both_sides
GROUP BY 1
