-- Each labelled receipt with its seeded hash bucket and side.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
b AS (
  SELECT user_id, merchant_id, coupon_id, date_received, CAST(date IS NOT NULL AS INTEGER) AS label,
         CAST(CAST('0x' || substr(md5(concat_ws('|', '42', user_id, merchant_id, coupon_id, date_received)), 1, 8) AS BIGINT) % 10000 AS INTEGER) AS bucket
  FROM log WHERE coupon_id IS NOT NULL
)
SELECT *, CASE WHEN bucket < 7000 THEN 'train' ELSE 'holdout' END AS split FROM b
