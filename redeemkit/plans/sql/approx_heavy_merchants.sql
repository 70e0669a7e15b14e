-- Merchants holding at least 1% of the offline log's rows, with their row counts.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
)
SELECT merchant_id, count(*) AS est_rows FROM log
WHERE merchant_id IS NOT NULL GROUP BY merchant_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM offline_records)
