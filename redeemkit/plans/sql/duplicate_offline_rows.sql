-- Groups of identical rows with at least two copies.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
)
SELECT user_id, merchant_id, coupon_id, discount_rate, distance, date_received, date, count(*) AS copies
FROM log GROUP BY ALL HAVING count(*) >= 2
