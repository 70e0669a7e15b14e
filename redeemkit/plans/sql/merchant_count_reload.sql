-- Per-merchant count files of an earlier period; an empty count is 0.
SELECT file_name, line_no, nullif(fields[1], 'null') AS merchant_id,
         CASE WHEN fields[2] = '' THEN 0 ELSE CAST(fields[2] AS BIGINT) END AS merchant_coupons,
         CASE WHEN fields[3] = '' THEN 0 ELSE CAST(fields[3] AS BIGINT) END AS merchant_redemptions,
         CASE WHEN fields[4] = '' THEN 0 ELSE CAST(fields[4] AS BIGINT) END AS merchant_purchases
  FROM (SELECT file_name, line_no, fields
  FROM (SELECT file_name, line_no, string_split(regexp_replace(regexp_replace(line, '\r\z', ''), '\A\x{FEFF}', ''), ',') AS fields FROM landed_lines
        WHERE starts_with(file_name, 'landing/merchant_counts/')) l
  WHERE len(fields) = 4) c
