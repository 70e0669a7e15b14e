-- Redemption rate by form of discount and distance band.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
receipts AS (
  SELECT CASE WHEN discount_rate IS NULL THEN 'missing'
              WHEN regexp_full_match(discount_rate, '0\.[0-9]+') THEN 'rate'
              WHEN regexp_full_match(discount_rate, '[0-9]+:[0-9]+') THEN 'spend_save' ELSE 'junk' END AS discount_kind,
         CASE WHEN distance IS NULL THEN 'missing'
              WHEN regexp_full_match(distance, '[0-9]|10') THEN distance ELSE 'junk' END AS distance_band, date
  FROM log WHERE coupon_id IS NOT NULL
)
SELECT discount_kind, distance_band, count(*) AS receipts, count(date) AS redemptions,
       count(date) / count(*) AS redemption_rate
FROM receipts GROUP BY ALL
