-- Requests from unseen users, for unseen merchants, or both.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
r AS (SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id FROM coupon_requests),
flags AS (
  SELECT (r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM log WHERE user_id IS NOT NULL)) AS uu,
         (r.merchant_id IS NULL OR r.merchant_id NOT IN (SELECT merchant_id FROM log WHERE merchant_id IS NOT NULL)) AS um
  FROM r
)
SELECT count(*) AS requests, count(*) FILTER (WHERE uu) AS unseen_user,
       count(*) FILTER (WHERE um) AS unseen_merchant, count(*) FILTER (WHERE uu AND um) AS unseen_both
FROM flags
