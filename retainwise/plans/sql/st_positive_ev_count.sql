SELECT CAST(COUNT(*) FILTER (WHERE net_ev > 0) AS BIGINT) AS n_positive_options FROM st_offer_economics
