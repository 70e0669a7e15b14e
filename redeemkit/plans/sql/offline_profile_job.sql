-- One row: shape, segment sizes and redemption rate of the offline log.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
c AS (SELECT count(*) AS rows,
       count(*) FILTER (WHERE coupon_id IS NOT NULL) AS receipts,
       count(*) FILTER (WHERE coupon_id IS NULL) AS couponless,
       count(*) FILTER (WHERE coupon_id IS NULL AND date IS NULL) AS idle,
       count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NULL) AS negatives,
       count(*) FILTER (WHERE coupon_id IS NOT NULL AND date IS NOT NULL) AS positives,
       count(*) FILTER (WHERE date IS NOT NULL) AS purchases FROM log)
SELECT rows, CAST(7 AS INTEGER) AS columns, receipts, couponless, idle, negatives, positives, purchases,
       CAST(positives AS DOUBLE) / nullif(receipts, 0) AS redemption_rate
FROM c
