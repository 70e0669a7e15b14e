-- Rows of the online log per shop and per shopper.
SELECT 'merchant' AS key_kind, nullif(merchant_id, 'null') AS key_value, count(*) AS row_count FROM online_records GROUP BY ALL
UNION ALL
SELECT 'user', nullif(user_id, 'null'), count(*) FROM online_records GROUP BY ALL
