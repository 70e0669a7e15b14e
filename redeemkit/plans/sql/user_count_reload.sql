-- Per-user count files of an earlier period; an empty count is 0.
SELECT file_name, line_no, nullif(fields[1], 'null') AS user_id,
         CASE WHEN fields[2] = '' THEN 0 ELSE CAST(fields[2] AS BIGINT) END AS user_redemptions,
         CASE WHEN fields[3] = '' THEN 0 ELSE CAST(fields[3] AS BIGINT) END AS user_purchases
  FROM (SELECT file_name, line_no, fields
  FROM (SELECT file_name, line_no, string_split(regexp_replace(regexp_replace(line, '\r\z', ''), '\A\x{FEFF}', ''), ',') AS fields FROM landed_lines
        WHERE starts_with(file_name, 'landing/user_counts/')) l
  WHERE len(fields) = 3) c
