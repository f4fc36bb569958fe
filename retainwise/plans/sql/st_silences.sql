-- Per person: spans without a delivery that are longer than the churn limit, up to the latest delivery of all.
SELECT customer_unique_id, silent_since, returned_on,
       CAST(date_diff('day', silent_since, COALESCE(returned_on, latest)) AS INTEGER) AS days_silent
FROM (
    SELECT customer_unique_id, order_date AS silent_since,
           LEAD(order_date) OVER (PARTITION BY customer_unique_id ORDER BY order_date) AS returned_on,
           (SELECT MAX(order_date) FROM st_delivered_keys) AS latest
    FROM (
        SELECT DISTINCT a.customer_unique_id, d.order_date
        FROM st_delivered_keys d
        JOIN buyer_accounts a ON a.customer_id = d.customer_id
        WHERE d.order_date IS NOT NULL
    )
)
WHERE date_diff('day', silent_since, COALESCE(returned_on, latest)) > {churn_days}
