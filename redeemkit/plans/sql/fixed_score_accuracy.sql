-- Share of receipts whose fixed user score lies within 0.5 of the label.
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
),
scored AS (
  SELECT CAST(r.date IS NOT NULL AS INTEGER) AS label,
         coalesce(CAST(u.user_redemptions AS DOUBLE) / nullif(u.user_purchases, 0), 0.0) AS score
  FROM log r LEFT JOIN users u ON r.user_id = u.user_id
  WHERE r.coupon_id IS NOT NULL
),
c AS (SELECT count(*) AS rows, count(*) FILTER (WHERE abs(score - label) <= 0.5) AS accurate FROM scored)
SELECT rows, accurate, CAST(accurate AS DOUBLE) / nullif(rows, 0) AS accuracy FROM c
