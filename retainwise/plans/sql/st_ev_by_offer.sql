SELECT offer_type, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE expected_value > 0) AS BIGINT) AS n_positive_ev,
       CAST(COUNT(*) FILTER (WHERE expected_value > 0) AS DOUBLE) / COUNT(*) AS pct_positive_ev,
       MIN(expected_value) AS min_ev, AVG(expected_value) AS avg_ev, MAX(expected_value) AS max_ev
FROM st_expected_value GROUP BY offer_type
