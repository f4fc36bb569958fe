SELECT avg_freight_bucket, CAST(SUM(n_customers) AS BIGINT) AS n_customers, CAST(SUM(used_fallback) AS BIGINT) AS used_fallback
FROM st_freight_baseline GROUP BY avg_freight_bucket
