-- Each training row's five counts as an ordered array of doubles.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
users AS (
  SELECT user_id,
         count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS user_redemptions,
         count(*) FILTER (WHERE date IS NOT NULL) AS user_purchases
  FROM log WHERE user_id IS NOT NULL GROUP BY user_id
),
merchants AS (
  SELECT merchant_id,
         count(*) FILTER (WHERE coupon_id IS NOT NULL) AS merchant_coupons,
         count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS merchant_redemptions,
         count(*) FILTER (WHERE date IS NOT NULL) AS merchant_purchases
  FROM log WHERE merchant_id IS NOT NULL GROUP BY merchant_id
)
SELECT r.user_id, r.merchant_id, r.coupon_id, r.date_received,
       CAST(r.date IS NOT NULL AS INTEGER) AS label,
       [CAST(coalesce(u.user_redemptions, 0) AS DOUBLE), CAST(coalesce(u.user_purchases, 0) AS DOUBLE),
        CAST(coalesce(m.merchant_coupons, 0) AS DOUBLE), CAST(coalesce(m.merchant_redemptions, 0) AS DOUBLE),
        CAST(coalesce(m.merchant_purchases, 0) AS DOUBLE)] AS features
FROM log r
LEFT JOIN users u ON r.user_id = u.user_id
LEFT JOIN merchants m ON r.merchant_id = m.merchant_id
WHERE r.coupon_id IS NOT NULL
