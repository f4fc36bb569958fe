WITH p AS (SELECT offer_type, SUM(n_customers) AS n FROM st_offer_mix_by_bucket GROUP BY offer_type)
SELECT offer_type, CAST(n AS BIGINT) AS n_customers, CAST(n AS DOUBLE) / (SELECT SUM(n) FROM p) AS share FROM p
