-- Per landed file: lines by outcome and whether another file has the same lines.
WITH classified AS (
  SELECT line_id, file_name, line_no, line, text,
         CASE WHEN starts_with(file_name, 'landing/offline/') THEN 'offline'
              WHEN starts_with(file_name, 'landing/requests/') THEN 'requests'
              WHEN starts_with(file_name, 'landing/user_counts/') THEN 'user_counts'
              WHEN starts_with(file_name, 'landing/merchant_counts/') THEN 'merchant_counts' END AS kind
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r\z', ''), '\A\x{FEFF}', '') AS text FROM landed_lines) l
),
split AS (
  SELECT *,
         CASE WHEN kind IN ('offline', 'requests')
              THEN string_split(regexp_replace(text, ',+\z', ''), ',')
              ELSE string_split(text, ',') END AS fields
  FROM classified
),
outcome AS (
  SELECT *, len(fields) AS field_count,
         CASE WHEN kind IS NULL THEN 'unknown_file'
              WHEN kind = 'offline' AND text = 'user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date' THEN 'header'
              WHEN kind = 'requests' AND text = 'user_id,merchant_id,coupon_id,discount_rate,distance,date_received' THEN 'header'
              WHEN len(fields) <> CASE kind WHEN 'offline' THEN 7 WHEN 'requests' THEN 6
                                            WHEN 'user_counts' THEN 3 ELSE 4 END THEN 'field_count'
              WHEN kind IN ('user_counts', 'merchant_counts')
                   AND list_bool_or(list_transform(fields[2:],
                         lambda x: x <> '' AND NOT regexp_full_match(x, '[0-9]+'))) THEN 'bad_count'
              ELSE 'accepted' END AS outcome
  FROM split
),
per_file AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE outcome = 'header') AS header_lines,
         count(*) FILTER (WHERE outcome = 'accepted') AS accepted_lines,
         count(*) FILTER (WHERE outcome NOT IN ('accepted', 'header')) AS rejected_lines,
         string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS body
  FROM outcome GROUP BY file_name
)
SELECT a.file_name, a.lines, a.header_lines, a.accepted_lines, a.rejected_lines,
       EXISTS (SELECT 1 FROM per_file b
               WHERE b.file_name <> a.file_name AND b.lines = a.lines AND b.body = a.body) AS copy_of_other
FROM per_file a
