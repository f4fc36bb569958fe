WITH j AS (
  SELECT f.avg_freight_bucket, o.repurchased_60d
  FROM st_freight_at_anchor f
  JOIN st_outcomes_60d o ON o.customer_unique_id = f.customer_unique_id AND o.anchor_date = f.anchor_date),
b AS (
  SELECT avg_freight_bucket, COUNT(*) AS n_customers,
         CAST(SUM(repurchased_60d) AS DOUBLE) / COUNT(*) AS bucket_p0_60d
  FROM j GROUP BY avg_freight_bucket),
o AS (SELECT CAST(SUM(repurchased_60d) AS DOUBLE) / COUNT(*) AS overall_p0_60d FROM j)
SELECT b.avg_freight_bucket, CAST(b.n_customers AS BIGINT) AS n_customers, b.bucket_p0_60d, o.overall_p0_60d,
       CASE WHEN b.n_customers >= {min_customers} THEN b.bucket_p0_60d ELSE o.overall_p0_60d END AS p0_60d_final,
       CAST(CASE WHEN b.n_customers >= {min_customers} THEN 0 ELSE 1 END AS INTEGER) AS used_fallback
FROM b CROSS JOIN o
