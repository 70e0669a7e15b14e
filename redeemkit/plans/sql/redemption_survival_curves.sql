-- Kaplan-Meier curves of coupons that stay unredeemed, by form of discount.
WITH receipts AS (
  SELECT CASE WHEN discount_rate IS NULL OR discount_rate = 'null' THEN 'missing'
              WHEN regexp_full_match(discount_rate, '0\.[0-9]+') THEN 'rate'
              WHEN regexp_full_match(discount_rate, '[0-9]+:[0-9]+') THEN 'spend_save' ELSE 'junk' END AS discount_kind,
         coalesce(date, 'null') <> 'null' AS bought,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') AND date_received BETWEEN '20160101' AND '20160630'
              THEN try_strptime(date_received, '%Y%m%d') END AS received,
         CASE WHEN coalesce(date, 'null') = 'null' THEN TIMESTAMP '2016-06-30'
              WHEN regexp_full_match(date, '[0-9]{8}') AND date BETWEEN '20160101' AND '20160630' THEN try_strptime(date, '%Y%m%d') END AS until
  FROM offline_records WHERE coupon_id <> 'null'
),
waits AS (SELECT discount_kind, bought, CASE WHEN until >= received THEN date_diff('day', received, until) END AS wait FROM receipts),
kinds AS (
  SELECT discount_kind, count(*) FILTER (WHERE wait IS NULL) AS unusable, coalesce(max(wait) FILTER (WHERE bought), 0) AS longest
  FROM waits GROUP BY ALL
),
days AS (SELECT discount_kind, unusable, unnest(range(0, longest + 1))::INT AS day FROM kinds),
risks AS (
  SELECT d.discount_kind, d.day, count(w.wait) FILTER (WHERE w.wait >= d.day) AS at_risk,
         count(*) FILTER (WHERE w.wait = d.day AND w.bought) AS redeemed, d.unusable
  FROM days d JOIN waits w USING (discount_kind) GROUP BY ALL
)
SELECT discount_kind, day, at_risk, redeemed,
       product(coalesce(1 - redeemed / nullif(at_risk, 0), 1)) OVER (PARTITION BY discount_kind ORDER BY day) AS open_share, unusable
FROM risks
