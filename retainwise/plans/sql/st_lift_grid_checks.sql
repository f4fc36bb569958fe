WITH t AS (SELECT COUNT(*) AS n, COUNT(DISTINCT avg_freight_bucket) AS bands, COUNT(DISTINCT offer_type) AS offers FROM st_lift_assumptions),
rep AS (SELECT COUNT(*) AS r FROM (SELECT 1 FROM st_lift_assumptions GROUP BY avg_freight_bucket, offer_type HAVING COUNT(*) > 1)),
ship AS (SELECT COUNT(*) AS b FROM (SELECT avg_freight_bucket FROM st_lift_assumptions GROUP BY avg_freight_bucket
                                     HAVING COUNT(*) FILTER (WHERE offer_type = 'free_shipping') <> 1)),
per AS (SELECT offer_type, MIN(assumed_lift) AS lo, MAX(assumed_lift) AS hi, COUNT(*) AS n FROM st_lift_assumptions GROUP BY offer_type)
SELECT 'lift_rows' AS check_name, CAST(n AS DOUBLE) AS value, n = bands * offers AS passed FROM t
UNION ALL SELECT 'repeated_pairs', CAST(r AS DOUBLE), r = 0 FROM rep
UNION ALL SELECT 'bad_shipping_bands', CAST(b AS DOUBLE), b = 0 FROM ship
UNION ALL SELECT 'min_lift:' || offer_type, lo, CAST(NULL AS BOOLEAN) FROM per
UNION ALL SELECT 'max_lift:' || offer_type, hi, CAST(NULL AS BOOLEAN) FROM per
UNION ALL SELECT 'n_rows:' || offer_type, CAST(n AS DOUBLE), CAST(NULL AS BOOLEAN) FROM per
