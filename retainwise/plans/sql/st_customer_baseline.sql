SELECT f.customer_unique_id, f.anchor_date, f.avg_freight_bucket, b.p0_60d_final, b.used_fallback
FROM st_freight_at_anchor f
JOIN st_bucket_baseline b ON b.avg_freight_bucket = f.avg_freight_bucket
