-- Accepted offline-log lines as the typed 7-column table.
WITH accepted AS (
  SELECT file_name, line_no, fields
  FROM (SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\r\z', ''), '\A\x{FEFF}', '') AS text FROM landed_lines
        WHERE starts_with(file_name, 'landing/offline/')) l,
       LATERAL (SELECT string_split(regexp_replace(text, ',+\z', ''), ',') AS fields) s
  WHERE text <> 'user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date' AND len(fields) = 7
)
SELECT file_name, line_no,
       nullif(fields[1], 'null') AS user_id,
       nullif(fields[2], 'null') AS merchant_id,
       nullif(fields[3], 'null') AS coupon_id,
       nullif(fields[4], 'null') AS discount_rate,
       nullif(fields[5], 'null') AS distance,
       nullif(fields[6], 'null') AS date_received,
       nullif(fields[7], 'null') AS date
FROM accepted
