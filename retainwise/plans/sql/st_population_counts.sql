SELECT CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT (customer_unique_id, anchor_date)) AS BIGINT) AS n_anchors,
       CAST(COUNT(DISTINCT customer_unique_id) AS BIGINT) AS n_customers
FROM st_expected_value
