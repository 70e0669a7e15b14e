-- Shoppers by how they buy: with coupons, without, both ways or not at all.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
shoppers AS (
  SELECT user_id, count(coupon_id) AS receipts,
         count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS redemptions,
         count(*) FILTER (WHERE coupon_id IS NULL AND date IS NOT NULL) AS plain_purchases
  FROM log WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT *, CASE WHEN redemptions > 0 AND plain_purchases = 0 THEN 'coupon_only'
               WHEN redemptions > 0 THEN 'both'
               WHEN plain_purchases > 0 THEN 'full_price' ELSE 'no_purchase' END AS segment
FROM shoppers
