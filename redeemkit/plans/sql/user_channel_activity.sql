-- Per known shopper: offline rows beside online rows.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
online AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id
  FROM online_records
),
a AS (SELECT user_id, count(*) AS n FROM log WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT user_id, count(*) AS n FROM online WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.n, 0) AS offline_rows, coalesce(b.n, 0) AS online_rows
FROM a FULL OUTER JOIN b ON a.user_id = b.user_id
