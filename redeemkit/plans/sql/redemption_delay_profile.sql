-- Per merchant: redemptions by delay from receipt and the median delay in days.
WITH log AS (
  SELECT nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id,
         nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
days AS (
  SELECT merchant_id,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}')
              THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received,
         CASE WHEN regexp_full_match(date, '[0-9]{8}')
              THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS bought
  FROM log WHERE coupon_id IS NOT NULL AND date IS NOT NULL
),
delays AS (SELECT merchant_id, bought - received AS delay FROM days)
SELECT merchant_id,
       count(*) AS redemptions,
       count(*) FILTER (WHERE delay IS NULL) AS undated,
       count(*) FILTER (WHERE delay < 0) AS before_receipt,
       count(*) FILTER (WHERE delay = 0) AS same_day,
       count(*) FILTER (WHERE delay BETWEEN 1 AND 15) AS within_window,
       count(*) FILTER (WHERE delay > 15) AS later,
       quantile_cont(CAST(delay AS DOUBLE), 0.5) AS median_delay_days
FROM delays GROUP BY merchant_id
