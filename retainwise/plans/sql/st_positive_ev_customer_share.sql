SELECT CASE WHEN COUNT(DISTINCT customer_unique_id) = 0 THEN NULL
            ELSE CAST(COUNT(DISTINCT CASE WHEN net_ev > 0 THEN customer_unique_id END) AS DOUBLE)
                 / COUNT(DISTINCT customer_unique_id) END AS share
FROM st_offer_economics
