-- Count, mean, sample deviation, min, interpolated quartiles and max of user_purchases.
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
SELECT count(user_purchases) AS count, avg(user_purchases) AS mean, stddev_samp(user_purchases) AS stddev,
       CAST(min(user_purchases) AS DOUBLE) AS min,
       quantile_cont(user_purchases, 0.25) AS q1, quantile_cont(user_purchases, 0.5) AS median,
       quantile_cont(user_purchases, 0.75) AS q3, CAST(max(user_purchases) AS DOUBLE) AS max
FROM users
