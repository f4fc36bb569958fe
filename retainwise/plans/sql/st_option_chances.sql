-- The chance of another order with each option: the lift moves the baseline, but not past 0 or 1.
WITH lifted AS (
  SELECT customer_unique_id, anchor_date, offer_type, avg_freight_bucket, b.p0_60d_final, l.assumed_lift,
         b.p0_60d_final + l.assumed_lift AS moved
  FROM st_anchor_options
  LEFT JOIN (SELECT customer_unique_id, anchor_date, p0_60d_final FROM st_customer_baseline) b USING (customer_unique_id, anchor_date)
  LEFT JOIN st_lift_assumptions l USING (avg_freight_bucket, offer_type))
SELECT * EXCLUDE (moved),
       CAST(IF(moved IS NULL, NULL, GREATEST(0, LEAST(1, moved))) AS DOUBLE) AS p1_60d,
       IF(moved BETWEEN 0 AND 1, assumed_lift, GREATEST(0, LEAST(1, moved)) - p0_60d_final) AS delta_p
FROM lifted
