-- Redeemed receipts divided by distinct known users.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
c AS (SELECT count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS positives,
             count(DISTINCT user_id) AS users FROM log)
SELECT positives, users, CAST(positives AS DOUBLE) / nullif(users, 0) AS redemptions_per_user FROM c
