SELECT CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * (CAST(COUNT(*) FILTER (WHERE net_ev > 0) AS DOUBLE) / COUNT(*)) END AS pct
FROM st_offer_economics
