-- Per offline-log column: missing tokens, NULLs, empties, near-miss nulls, padding, longest.
SELECT 'user_id' AS column_name,
       count(*) FILTER (WHERE user_id = 'null') AS null_token,
       count(*) FILTER (WHERE user_id IS NULL) AS sql_null,
       count(*) FILTER (WHERE user_id = '') AS empty,
       count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(user_id, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '')) = 'null'
                          AND user_id <> 'null') AS null_variant,
       count(*) FILTER (WHERE user_id <> '' AND (regexp_matches(user_id, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(user_id, '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\z'))) AS padded,
       CAST(coalesce(max(length(user_id)), 0) AS INTEGER) AS max_length
FROM offline_records
UNION ALL
SELECT 'merchant_id' AS column_name,
       count(*) FILTER (WHERE merchant_id = 'null') AS null_token,
       count(*) FILTER (WHERE merchant_id IS NULL) AS sql_null,
       count(*) FILTER (WHERE merchant_id = '') AS empty,
       count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(merchant_id, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '')) = 'null'
                          AND merchant_id <> 'null') AS null_variant,
       count(*) FILTER (WHERE merchant_id <> '' AND (regexp_matches(merchant_id, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(merchant_id, '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\z'))) AS padded,
       CAST(coalesce(max(length(merchant_id)), 0) AS INTEGER) AS max_length
FROM offline_records
UNION ALL
SELECT 'coupon_id' AS column_name,
       count(*) FILTER (WHERE coupon_id = 'null') AS null_token,
       count(*) FILTER (WHERE coupon_id IS NULL) AS sql_null,
       count(*) FILTER (WHERE coupon_id = '') AS empty,
       count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(coupon_id, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '')) = 'null'
                          AND coupon_id <> 'null') AS null_variant,
       count(*) FILTER (WHERE coupon_id <> '' AND (regexp_matches(coupon_id, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(coupon_id, '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\z'))) AS padded,
       CAST(coalesce(max(length(coupon_id)), 0) AS INTEGER) AS max_length
FROM offline_records
UNION ALL
SELECT 'discount_rate' AS column_name,
       count(*) FILTER (WHERE discount_rate = 'null') AS null_token,
       count(*) FILTER (WHERE discount_rate IS NULL) AS sql_null,
       count(*) FILTER (WHERE discount_rate = '') AS empty,
       count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(discount_rate, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '')) = 'null'
                          AND discount_rate <> 'null') AS null_variant,
       count(*) FILTER (WHERE discount_rate <> '' AND (regexp_matches(discount_rate, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(discount_rate, '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\z'))) AS padded,
       CAST(coalesce(max(length(discount_rate)), 0) AS INTEGER) AS max_length
FROM offline_records
UNION ALL
SELECT 'distance' AS column_name,
       count(*) FILTER (WHERE distance = 'null') AS null_token,
       count(*) FILTER (WHERE distance IS NULL) AS sql_null,
       count(*) FILTER (WHERE distance = '') AS empty,
       count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(distance, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '')) = 'null'
                          AND distance <> 'null') AS null_variant,
       count(*) FILTER (WHERE distance <> '' AND (regexp_matches(distance, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(distance, '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\z'))) AS padded,
       CAST(coalesce(max(length(distance)), 0) AS INTEGER) AS max_length
FROM offline_records
UNION ALL
SELECT 'date_received' AS column_name,
       count(*) FILTER (WHERE date_received = 'null') AS null_token,
       count(*) FILTER (WHERE date_received IS NULL) AS sql_null,
       count(*) FILTER (WHERE date_received = '') AS empty,
       count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(date_received, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '')) = 'null'
                          AND date_received <> 'null') AS null_variant,
       count(*) FILTER (WHERE date_received <> '' AND (regexp_matches(date_received, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(date_received, '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\z'))) AS padded,
       CAST(coalesce(max(length(date_received)), 0) AS INTEGER) AS max_length
FROM offline_records
UNION ALL
SELECT 'date' AS column_name,
       count(*) FILTER (WHERE date = 'null') AS null_token,
       count(*) FILTER (WHERE date IS NULL) AS sql_null,
       count(*) FILTER (WHERE date = '') AS empty,
       count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(date, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '')) = 'null'
                          AND date <> 'null') AS null_variant,
       count(*) FILTER (WHERE date <> '' AND (regexp_matches(date, '\A[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(date, '[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\z'))) AS padded,
       CAST(coalesce(max(length(date)), 0) AS INTEGER) AS max_length
FROM offline_records
