WITH c AS (
  SELECT customer_unique_id, COUNT(DISTINCT p0_60d_final) AS d FROM st_expected_value GROUP BY customer_unique_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY d DESC, customer_unique_id ASC) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, customer_unique_id, CAST(d AS BIGINT) AS distinct_p0_values_for_customer
FROM r WHERE rk <= 20
