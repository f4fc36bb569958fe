-- Every anchor with every row of the offer table; an offer's cost takes a share of the expected order value and of the average freight.
WITH offers(offer_type, value_rate, freight_rate) AS (
  VALUES ('no_offer', 0.0, 0.0), ('discount_5_percent', 0.05, 0.0), ('discount_10_percent', 0.10, 0.0), ('free_shipping', 0.0, 1.0)),
anchor AS (
  SELECT customer_unique_id, anchor_date, f.customer_type, f.avg_freight_bucket,
         COALESCE(v.expected_order_value_at_anchor, 0) AS expected_order_value_safe, COALESCE(f.avg_freight, 0) AS avg_freight_safe
  FROM st_freight_at_anchor f JOIN st_value_at_anchor v USING (customer_unique_id, anchor_date))
SELECT customer_unique_id, anchor_date, customer_type, expected_order_value_safe, avg_freight_safe, offer_type,
       CAST(value_rate AS DOUBLE) * expected_order_value_safe + CAST(freight_rate AS DOUBLE) * avg_freight_safe AS offer_cost,
       avg_freight_bucket
FROM anchor, offers
