-- The first ten rows of the offline log under a total order, NULL first.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
)
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, merchant_id NULLS FIRST, coupon_id NULLS FIRST, discount_rate NULLS FIRST, distance NULLS FIRST, date_received NULLS FIRST, date NULLS FIRST) AS INTEGER) AS rank, *
FROM log ORDER BY user_id NULLS FIRST, merchant_id NULLS FIRST, coupon_id NULLS FIRST, discount_rate NULLS FIRST, distance NULLS FIRST, date_received NULLS FIRST, date NULLS FIRST LIMIT 10
