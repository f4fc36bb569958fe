SELECT offer_type,
       CAST(SUM(CASE WHEN avg_freight_bucket = 'Unknown' THEN n_customers END) AS BIGINT) AS band_unknown,
       CAST(SUM(CASE WHEN avg_freight_bucket = 'Free' THEN n_customers END) AS BIGINT) AS band_free,
       CAST(SUM(CASE WHEN avg_freight_bucket = '0-10' THEN n_customers END) AS BIGINT) AS band_0_10,
       CAST(SUM(CASE WHEN avg_freight_bucket = '10-20' THEN n_customers END) AS BIGINT) AS band_10_20,
       CAST(SUM(CASE WHEN avg_freight_bucket = '20-30' THEN n_customers END) AS BIGINT) AS band_20_30,
       CAST(SUM(CASE WHEN avg_freight_bucket = '31-50' THEN n_customers END) AS BIGINT) AS band_31_50,
       CAST(SUM(CASE WHEN avg_freight_bucket = '51-100' THEN n_customers END) AS BIGINT) AS band_51_100,
       CAST(SUM(CASE WHEN avg_freight_bucket = '100+' THEN n_customers END) AS BIGINT) AS band_100_plus
FROM st_offer_mix_by_bucket GROUP BY offer_type
