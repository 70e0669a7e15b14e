-- Receipts with counts of what was known on the days before each was received.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
dated AS (
  SELECT row_number() OVER () AS n, *,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN date_received END AS received,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN date END AS sold
  FROM log
),
events AS (
  SELECT *, CASE WHEN sold IS NOT NULL THEN greatest(sold, coalesce(received, sold)) END AS known FROM dated
),
users AS (
  SELECT r.n, count(e.coupon_id) AS user_redemptions, count(*) AS user_purchases
  FROM events r JOIN events e ON r.user_id = e.user_id AND e.known < r.received
  WHERE r.coupon_id IS NOT NULL GROUP BY r.n
),
merchants AS (
  SELECT r.n, count(*) FILTER (WHERE e.coupon_id IS NOT NULL AND e.received < r.received) AS merchant_coupons,
         count(*) FILTER (WHERE e.coupon_id IS NOT NULL AND e.known < r.received) AS merchant_redemptions,
         count(*) FILTER (WHERE e.known < r.received) AS merchant_purchases
  FROM events r JOIN events e ON r.merchant_id = e.merchant_id AND (e.received < r.received OR e.known < r.received)
  WHERE r.coupon_id IS NOT NULL GROUP BY r.n
)
SELECT user_id, merchant_id, coupon_id, date_received, coalesce(user_redemptions, 0) AS user_redemptions,
       coalesce(user_purchases, 0) AS user_purchases, coalesce(merchant_coupons, 0) AS merchant_coupons,
       coalesce(merchant_redemptions, 0) AS merchant_redemptions, coalesce(merchant_purchases, 0) AS merchant_purchases,
       CAST(date IS NOT NULL AS INTEGER) AS label
FROM events LEFT JOIN users USING (n) LEFT JOIN merchants USING (n)
WHERE coupon_id IS NOT NULL
