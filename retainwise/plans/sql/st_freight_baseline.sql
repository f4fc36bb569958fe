SELECT avg_freight_bucket, n_customers, used_fallback, p0_60d_final FROM st_bucket_baseline
