-- Purchases of each shopper in spells that a pause of over 7 days parts.
WITH days AS (
  SELECT user_id, CASE WHEN regexp_full_match(date, '(19|20)[0-9]{6}') THEN try_strptime(date, '%Y%m%d')::DATE END AS day,
         count(*) AS purchases, count(*) FILTER (WHERE coupon_id <> 'null') AS redemptions
  FROM offline_records WHERE date <> 'null' AND user_id <> 'null' GROUP BY ALL
),
pauses AS (
  SELECT *, date_diff('day', lag(day) OVER (PARTITION BY user_id ORDER BY day), day) AS pause FROM days WHERE day IS NOT NULL
),
numbered AS (
  SELECT *, (sum(CASE WHEN pause <= 7 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY day))::INT AS spell_no FROM pauses
)
SELECT user_id, spell_no, strftime(min(day), '%Y%m%d') AS first_day, strftime(max(day), '%Y%m%d') AS last_day,
       count(*) AS purchase_days, sum(purchases)::BIGINT AS purchases, sum(redemptions)::BIGINT AS redemptions,
       max(pause) FILTER (WHERE pause > 7) AS days_since_last
FROM numbered GROUP BY user_id, spell_no
UNION ALL
SELECT user_id, 0, NULL, NULL, 0, purchases, redemptions, NULL FROM days WHERE day IS NULL
