-- Stored counts plus the landed log, month by month.
WITH log AS (SELECT *, regexp_extract(file_name, '\Alanding/offline/([^/]*)/', 1) AS month FROM (
WITH accepted AS (
  SELECT file_name, line_no, fields
  FROM (SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\r\z', ''), '\A\x{FEFF}', '') AS text FROM landed_lines
        WHERE starts_with(file_name, 'landing/offline/')) l,
       LATERAL (SELECT string_split(regexp_replace(text, ',+\z', ''), ',') AS fields) s
  WHERE text <> 'user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date' AND len(fields) = 7
)
SELECT file_name, line_no,
       nullif(fields[1], 'null') AS user_id,
       nullif(fields[2], 'null') AS merchant_id,
       nullif(fields[3], 'null') AS coupon_id,
       nullif(fields[4], 'null') AS discount_rate,
       nullif(fields[5], 'null') AS distance,
       nullif(fields[6], 'null') AS date_received,
       nullif(fields[7], 'null') AS date
FROM accepted
)),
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
months AS (SELECT DISTINCT month FROM log),
events AS (
  SELECT month, 'user' AS kind, user_id AS id, NULL AS coupons,
         CAST(coupon_id IS NOT NULL AND date IS NOT NULL AS INTEGER) AS redemptions, CAST(date IS NOT NULL AS INTEGER) AS purchases FROM log
  UNION ALL
  SELECT month, 'merchant', merchant_id, CAST(coupon_id IS NOT NULL AS INTEGER),
         CAST(coupon_id IS NOT NULL AND date IS NOT NULL AS INTEGER), CAST(date IS NOT NULL AS INTEGER) FROM log
  UNION ALL SELECT NULL, 'user', user_id, NULL, user_redemptions, user_purchases FROM prior_users
  UNION ALL SELECT NULL, 'merchant', merchant_id, merchant_coupons, merchant_redemptions, merchant_purchases FROM prior_merchants
)
SELECT *, concat_ws(',', id, coupons, redemptions, purchases) AS line
FROM (
  SELECT m.month, kind, id, CAST(sum(coupons) AS BIGINT) AS coupons, CAST(sum(redemptions) AS BIGINT) AS redemptions,
         CAST(sum(purchases) AS BIGINT) AS purchases
  FROM months m JOIN events e ON e.month IS NULL OR e.month <= m.month
  WHERE id IS NOT NULL GROUP BY m.month, kind, id
)
