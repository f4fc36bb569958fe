SELECT CASE WHEN p0_60d_final = 0 THEN 'p0=0 (dead)'
            WHEN p0_60d_final < 0.05 THEN '0–5%'
            WHEN p0_60d_final < 0.10 THEN '5–10%'
            WHEN p0_60d_final < 0.20 THEN '10–20%'
            ELSE '20%+' END AS p0_bucket,
       CAST(COUNT(*) AS BIGINT) AS n_anchors
FROM st_baseline_anchors GROUP BY 1
