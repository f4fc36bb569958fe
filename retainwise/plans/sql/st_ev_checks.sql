WITH m AS (
  SELECT COUNT(*) AS rows_,
         COUNT(*) FILTER (WHERE expected_order_value_safe IS NULL) AS null_eov,
         COUNT(*) FILTER (WHERE offer_cost IS NULL) AS null_cost,
         COUNT(*) FILTER (WHERE delta_p IS NULL) AS null_delta,
         COUNT(*) FILTER (WHERE expected_value IS NULL) AS null_ev,
         COUNT(*) FILTER (WHERE offer_type = 'no_offer' AND (abs(expected_value) > {tolerance}
                          OR abs(offer_cost) > {tolerance} OR abs(delta_p) > {tolerance})) AS bad,
         COUNT(DISTINCT p0_60d_final) AS n_p0, MIN(p0_60d_final) AS min_p0, MAX(p0_60d_final) AS max_p0,
         (SELECT COUNT(*) FROM st_anchor_options) AS cost_rows
  FROM st_expected_value),
per AS (
  SELECT offer_type, MIN(expected_value) AS lo, AVG(expected_value) AS mean, MAX(expected_value) AS hi,
         AVG(CASE WHEN expected_value > 0 THEN 1.0 ELSE 0.0 END) AS pos
  FROM st_expected_value GROUP BY offer_type)
SELECT 'ev_rows' AS check_name, CAST(rows_ AS DOUBLE) AS value, rows_ = cost_rows AS passed FROM m
UNION ALL SELECT 'null_eov', CAST(null_eov AS DOUBLE), CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'null_cost', CAST(null_cost AS DOUBLE), CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'null_delta', CAST(null_delta AS DOUBLE), CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'null_ev', CAST(null_ev AS DOUBLE), CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'no_offer_bad_rows', CAST(bad AS DOUBLE), bad = 0 FROM m
UNION ALL SELECT 'n_rows', CAST(rows_ AS DOUBLE), CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'n_distinct_p0', CAST(n_p0 AS DOUBLE), CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'min_p0', min_p0, CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'max_p0', max_p0, CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'min_ev:' || offer_type, lo, CASE WHEN offer_type = 'no_offer' THEN lo = 0 END FROM per
UNION ALL SELECT 'avg_ev:' || offer_type, mean, CASE WHEN offer_type = 'no_offer' THEN mean = 0 END FROM per
UNION ALL SELECT 'max_ev:' || offer_type, hi, CASE WHEN offer_type = 'no_offer' THEN hi = 0 END FROM per
UNION ALL SELECT 'pct_positive:' || offer_type, CAST(pos AS DOUBLE), CAST(NULL AS BOOLEAN) FROM per
