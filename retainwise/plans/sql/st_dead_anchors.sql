WITH s AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE p0_60d_final = 0) AS d FROM st_baseline_anchors)
SELECT CAST(n AS BIGINT) AS n_anchors, CAST(d AS BIGINT) AS n_dead_anchors,
       CASE WHEN n = 0 THEN NULL ELSE CAST(d AS DOUBLE) / n END AS pct_dead_anchors
FROM s
