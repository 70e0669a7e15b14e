-- Each request with the first purchase reported for it in the 15 days after it.
WITH bought AS (
  SELECT DISTINCT user_id, merchant_id, coupon_id, date_received, date FROM receipt_deliveries
  WHERE 'null' NOT IN (user_id, merchant_id, coupon_id, date_received)
    AND regexp_full_match(date, '[0-9]{8}') AND regexp_full_match(date_received, '[0-9]{8}')
    AND date_diff('day', try_strptime(date_received, '%Y%m%d'), try_strptime(date, '%Y%m%d')) BETWEEN 0 AND 15
)
SELECT nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
       nullif(coupon_id, 'null') AS coupon_id, nullif(date_received, 'null') AS date_received,
       (SELECT min(b.date) FROM bought b WHERE b.user_id = r.user_id AND b.merchant_id = r.merchant_id
          AND b.coupon_id = r.coupon_id AND b.date_received = r.date_received) AS first_purchase
FROM coupon_requests r
