SELECT order_id, CAST(value_dec AS DOUBLE) AS order_value, CAST(freight_dec AS DOUBLE) AS order_freight
FROM st_order_totals_exact
