SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT p0_60d_final) AS BIGINT) AS n_distinct_p0,
       MIN(p0_60d_final) AS min_p0, MAX(p0_60d_final) AS max_p0
FROM st_bucket_baseline
