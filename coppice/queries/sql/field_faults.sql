-- Every field of a well-formed data line that fails a check.
SELECT file_id, line_no, place, column_name,
       CASE WHEN field = '' THEN 'missing'
            WHEN levels IS NOT NULL THEN
              CASE WHEN list_contains(levels, field) THEN NULL WHEN column_name = 'y' THEN 'labels' ELSE 'domain' END
            WHEN NOT regexp_full_match(field, '[+-]?[0-9]{1,18}') THEN 'type'
            WHEN field::BIGINT < low OR field::BIGINT > high THEN 'bounds' END AS fault
FROM (SELECT file_id, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
      FROM @file_lines WHERE is_data)
JOIN @study_columns USING (place)
WHERE fault IS NOT NULL
