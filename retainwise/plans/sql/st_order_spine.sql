SELECT order_id, order_date AS order_delivered_customer_date,
       CAST(value_dec AS DOUBLE) AS order_value, CAST(freight_dec AS DOUBLE) AS order_freight,
       customer_unique_id, churn_flag, customer_type,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_unique_id
                               ORDER BY order_date ASC NULLS LAST, order_id ASC) AS BIGINT) AS order_sequence
FROM st_spine_base
