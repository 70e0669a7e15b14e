-- The five most and least active ids per source and key kind.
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
profile AS (
  SELECT 'offline' AS source, 'merchant' AS key_kind, merchant_id AS key_value, count(*) AS row_count FROM log GROUP BY merchant_id
  UNION ALL
  SELECT 'offline', 'user', user_id, count(*) FROM log GROUP BY user_id
  UNION ALL
  SELECT 'online', 'merchant', merchant_id, count(*) FROM online GROUP BY merchant_id
  UNION ALL
  SELECT 'online', 'user', user_id, count(*) FROM online GROUP BY user_id
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY source, key_kind ORDER BY row_count DESC, key_value) AS most_rank,
         row_number() OVER (PARTITION BY source, key_kind ORDER BY row_count ASC, key_value) AS least_rank
  FROM profile WHERE key_value IS NOT NULL
)
SELECT source, key_kind, 'most' AS "end", CAST(most_rank AS INTEGER) AS rank, key_value, row_count
FROM ranked WHERE most_rank <= 5
UNION ALL
SELECT source, key_kind, 'least', CAST(least_rank AS INTEGER), key_value, row_count
FROM ranked WHERE least_rank <= 5
