WITH m AS (SELECT CAST(floor(net_ev * 1000000.0 + 0.5) AS BIGINT) AS micro, offer_type FROM st_offer_economics)
SELECT CAST(micro - ((micro % 5000000) + 5000000) % 5000000 AS DOUBLE) / 1000000.0 AS bin_start, offer_type,
       CAST(COUNT(*) AS BIGINT) AS n_options
FROM m GROUP BY 1, 2
