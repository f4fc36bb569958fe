WITH m AS (SELECT CAST(floor(p0_60d_final * 1000000.0 + 0.5) AS BIGINT) AS micro FROM st_baseline_anchors)
SELECT CAST(micro - ((micro % 5000) + 5000) % 5000 AS DOUBLE) / 1000000.0 AS bin_start, CAST(COUNT(*) AS BIGINT) AS n_anchors
FROM m GROUP BY 1
