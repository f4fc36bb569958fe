WITH bands AS (SELECT DISTINCT avg_freight_bucket FROM st_freight_at_anchor),
offers AS (SELECT * FROM (VALUES ('no_offer'), ('discount_5_percent'), ('discount_10_percent'), ('free_shipping')) t(offer_type))
SELECT b.avg_freight_bucket, o.offer_type,
       CAST(CASE
         WHEN o.offer_type = 'no_offer' THEN 0.0
         WHEN o.offer_type = 'discount_5_percent' THEN 0.03
         WHEN o.offer_type = 'discount_10_percent' THEN 0.05
         WHEN o.offer_type = 'free_shipping' THEN
           CASE b.avg_freight_bucket
             WHEN 'Unknown' THEN 0.03 WHEN 'Free' THEN 0.01 WHEN '0-10' THEN 0.02 WHEN '10-20' THEN 0.03
             WHEN '20-30' THEN 0.04 WHEN '31-50' THEN 0.05 WHEN '51-100' THEN 0.07 WHEN '100+' THEN 0.08
             ELSE 0.0 END
         ELSE 0.0 END AS DOUBLE) AS assumed_lift
FROM bands b CROSS JOIN offers o
