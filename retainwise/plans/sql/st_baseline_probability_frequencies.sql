WITH c AS (SELECT p0_60d_final, COUNT(*) AS n FROM st_expected_value GROUP BY p0_60d_final),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY n DESC, p0_60d_final ASC NULLS FIRST) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, p0_60d_final, CAST(n AS BIGINT) AS n FROM r WHERE rk <= 20
