-- Stored per-merchant counts plus this period's, new merchants inserted.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
prior_users AS (
  SELECT user_id, CAST(sum(user_redemptions) AS BIGINT) AS user_redemptions,
         CAST(sum(user_purchases) AS BIGINT) AS user_purchases
  FROM (SELECT file_name, line_no, nullif(fields[1], 'null') AS user_id,
         CASE WHEN fields[2] = '' THEN 0 ELSE CAST(fields[2] AS BIGINT) END AS user_redemptions,
         CASE WHEN fields[3] = '' THEN 0 ELSE CAST(fields[3] AS BIGINT) END AS user_purchases
  FROM (SELECT file_name, line_no, fields
  FROM (SELECT file_name, line_no, string_split(regexp_replace(regexp_replace(line, '\r\z', ''), '\A\x{FEFF}', ''), ',') AS fields FROM landed_lines
        WHERE starts_with(file_name, 'landing/user_counts/')) l
  WHERE len(fields) = 3) c) r WHERE user_id IS NOT NULL GROUP BY user_id
),
prior_merchants AS (
  SELECT merchant_id, CAST(sum(merchant_coupons) AS BIGINT) AS merchant_coupons,
         CAST(sum(merchant_redemptions) AS BIGINT) AS merchant_redemptions,
         CAST(sum(merchant_purchases) AS BIGINT) AS merchant_purchases
  FROM (SELECT file_name, line_no, nullif(fields[1], 'null') AS merchant_id,
         CASE WHEN fields[2] = '' THEN 0 ELSE CAST(fields[2] AS BIGINT) END AS merchant_coupons,
         CASE WHEN fields[3] = '' THEN 0 ELSE CAST(fields[3] AS BIGINT) END AS merchant_redemptions,
         CASE WHEN fields[4] = '' THEN 0 ELSE CAST(fields[4] AS BIGINT) END AS merchant_purchases
  FROM (SELECT file_name, line_no, fields
  FROM (SELECT file_name, line_no, string_split(regexp_replace(regexp_replace(line, '\r\z', ''), '\A\x{FEFF}', ''), ',') AS fields FROM landed_lines
        WHERE starts_with(file_name, 'landing/merchant_counts/')) l
  WHERE len(fields) = 4) c) r WHERE merchant_id IS NOT NULL GROUP BY merchant_id
),
batch AS (
  SELECT merchant_id,
         count(*) FILTER (WHERE coupon_id IS NOT NULL) AS merchant_coupons,
         count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS merchant_redemptions,
         count(*) FILTER (WHERE date IS NOT NULL) AS merchant_purchases
  FROM log WHERE merchant_id IS NOT NULL GROUP BY merchant_id
)
SELECT coalesce(s.merchant_id, b.merchant_id) AS merchant_id,
       coalesce(s.merchant_coupons, 0) + coalesce(b.merchant_coupons, 0) AS merchant_coupons,
       coalesce(s.merchant_redemptions, 0) + coalesce(b.merchant_redemptions, 0) AS merchant_redemptions,
       coalesce(s.merchant_purchases, 0) + coalesce(b.merchant_purchases, 0) AS merchant_purchases
FROM prior_merchants s FULL OUTER JOIN batch b ON s.merchant_id = b.merchant_id
