-- Per merchant: receipts, redemptions and purchases over the whole log.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
)
SELECT merchant_id,
       count(*) FILTER (WHERE coupon_id IS NOT NULL) AS merchant_coupons,
       count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS merchant_redemptions,
       count(*) FILTER (WHERE date IS NOT NULL) AS merchant_purchases
FROM log GROUP BY merchant_id
