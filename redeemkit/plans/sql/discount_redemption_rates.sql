-- Receipts, redemptions and redemption rate per discount_rate.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
)
SELECT discount_rate, count(*) AS receipts,
       count(*) FILTER (WHERE date IS NOT NULL) AS redemptions,
       CAST(count(*) FILTER (WHERE date IS NOT NULL) AS DOUBLE) / count(*) AS redemption_rate
FROM log WHERE coupon_id IS NOT NULL GROUP BY discount_rate
