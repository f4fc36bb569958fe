WITH m AS (
  SELECT COUNT(*) AS rows_,
         COUNT(*) FILTER (WHERE p0_60d_final IS NULL) AS null_p0,
         COUNT(*) FILTER (WHERE assumed_lift IS NULL) AS null_lift,
         COUNT(*) FILTER (WHERE p1_60d IS NULL) AS null_p1,
         MIN(p1_60d) AS min_p1, MAX(p1_60d) AS max_p1, MIN(delta_p) AS min_delta, MAX(delta_p) AS max_delta,
         COUNT(*) FILTER (WHERE offer_type = 'no_offer' AND abs(delta_p) > {tolerance}) AS bad,
         (SELECT COUNT(*) FROM st_anchor_options) AS cost_rows
  FROM st_option_chances)
SELECT 'p1_rows' AS check_name, CAST(rows_ AS DOUBLE) AS value, rows_ = cost_rows AS passed FROM m
UNION ALL SELECT 'null_p0', CAST(null_p0 AS DOUBLE), null_p0 = 0 FROM m
UNION ALL SELECT 'null_lift', CAST(null_lift AS DOUBLE), null_lift = 0 FROM m
UNION ALL SELECT 'null_p1', CAST(null_p1 AS DOUBLE), null_p1 = 0 FROM m
UNION ALL SELECT 'min_p1', min_p1, min_p1 >= 0 FROM m
UNION ALL SELECT 'max_p1', max_p1, max_p1 <= 1 FROM m
UNION ALL SELECT 'min_delta', min_delta, min_delta >= 0 FROM m
UNION ALL SELECT 'max_delta', max_delta, max_delta <= {max_lift} FROM m
UNION ALL SELECT 'no_offer_bad_delta', CAST(bad AS DOUBLE), bad = 0 FROM m
