-- Final row count per online shop.
WITH online AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id
  FROM online_records
)
SELECT merchant_id, count(*) AS row_count FROM online GROUP BY merchant_id
