-- Each delivered receipt once, in its latest revision.
SELECT receipt_id, revision, nullif(user_id, 'null') AS user_id, nullif(merchant_id, 'null') AS merchant_id,
       nullif(coupon_id, 'null') AS coupon_id, nullif(discount_rate, 'null') AS discount_rate,
       nullif(distance, 'null') AS distance, nullif(date_received, 'null') AS date_received,
       nullif(date, 'null') AS date, deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY receipt_id) AS deliveries FROM receipt_deliveries)
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY revision DESC, delivery_id DESC) = 1
