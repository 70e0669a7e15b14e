-- Two-channel shoppers with and without online coupon receipts: their offline redemption.
WITH log AS (
  SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
         nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
         nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
         nullif(date, 'null') AS date
  FROM offline_records
),
online AS (
  SELECT user_id, coalesce(bool_or(action = '2'), false) AS online_receipt
  FROM online_records WHERE user_id <> 'null' GROUP BY user_id
),
rows AS (SELECT * FROM log JOIN online USING (user_id))
SELECT g.online_receipt, count(DISTINCT r.user_id) AS shoppers, count(r.coupon_id) AS receipts,
       count(*) FILTER (WHERE r.coupon_id IS NOT NULL AND r.date IS NOT NULL) AS redemptions,
       count(*) FILTER (WHERE r.coupon_id IS NOT NULL AND r.date IS NOT NULL) / nullif(count(r.coupon_id), 0) AS redemption_rate
FROM (VALUES (true), (false)) g(online_receipt) LEFT JOIN rows r ON r.online_receipt = g.online_receipt
GROUP BY g.online_receipt
