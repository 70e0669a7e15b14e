-- Submission rows scored by the fixed user score.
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
  FROM log GROUP BY user_id
)
SELECT r.user_id, r.coupon_id, r.date_received,
       coalesce(CAST(u.user_redemptions AS DOUBLE) / nullif(u.user_purchases, 0), 0.0) AS prob
FROM (SELECT nullif(user_id, 'null') AS user_id, nullif(coupon_id, 'null') AS coupon_id,
             nullif(date_received, 'null') AS date_received FROM coupon_requests) r
LEFT JOIN users u ON r.user_id = u.user_id AND r.user_id IS NOT NULL
