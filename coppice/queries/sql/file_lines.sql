-- Every line with its unquoted fields, which are null unless it is well-formed.
WITH stripped AS (
  SELECT file_id, line_no,
         regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END,
                        '\r$', '') AS content
  FROM contact_lines
), cut AS (
  SELECT *, string_split(content, ';') AS raw FROM stripped
), unquoted AS (
  SELECT file_id, line_no, line_no > 1 AND content <> '' AS is_data,
         CASE WHEN len(raw) = 17 AND list_bool_and([regexp_full_match(part, '"[^"]*"|[^"]*') FOR part IN raw])
              THEN [trim(part, '"') FOR part IN raw] END AS fields
  FROM cut
)
SELECT *, bool_or(line_no = 1 AND fields IS NOT DISTINCT FROM [
         'age', 'job', 'marital', 'education', 'default', 'balance', 'housing', 'loan', 'contact', 'day',
         'month', 'duration', 'campaign', 'pdays', 'previous', 'poutcome', 'y'
       ]) OVER (PARTITION BY file_id) AS has_header
FROM unquoted
