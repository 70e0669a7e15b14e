-- Samples written as comma-joined lines (missing as null) and read back:
-- a line parses when it holds no line break and has exactly 7 fields once
-- trailing commas are stripped.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
written AS (
  SELECT concat_ws(',', coalesce(user_id, 'null'), coalesce(merchant_id, 'null'), coalesce(coupon_id, 'null'),
                   coalesce(discount_rate, 'null'), coalesce(distance, 'null'),
                   coalesce(date_received, 'null'), coalesce(date, 'null')) AS text,
         CAST(date IS NOT NULL AS INTEGER) AS label
  FROM log WHERE coupon_id IS NOT NULL
),
back AS (
  SELECT string_split(regexp_replace(regexp_replace(text, '\A\x{FEFF}', ''), ',+\z', ''), ',') AS fields, text, label
  FROM written WHERE NOT regexp_matches(text, '[\n\r]')
)
SELECT nullif(fields[1], 'null') AS user_id, nullif(fields[2], 'null') AS merchant_id,
       nullif(fields[3], 'null') AS coupon_id, nullif(fields[4], 'null') AS discount_rate,
       nullif(fields[5], 'null') AS distance, nullif(fields[6], 'null') AS date_received,
       nullif(fields[7], 'null') AS date, label
FROM back
WHERE len(fields) = 7 AND text <> 'user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date'
