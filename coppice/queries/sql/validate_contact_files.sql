WITH files AS (
  SELECT file_id, count(*) FILTER (is_data) AS data_lines,
         bool_or(NOT has_header OR is_data AND fields IS NULL) AS bad_schema,
         count(DISTINCT fields) FILTER (is_data) AS distinct_lines,
         count(DISTINCT fields[17]) FILTER (is_data) AS n_labels
  FROM @file_lines GROUP BY file_id
), first_faults AS (
  SELECT * FROM @field_faults
  QUALIFY row_number() OVER (
    PARTITION BY file_id
    ORDER BY CASE fault WHEN 'missing' THEN 0 WHEN 'domain' THEN 2 WHEN 'labels' THEN 3 ELSE 1 END, place, fault DESC
  ) = 1
)
SELECT file_id, data_lines,
       CASE WHEN bad_schema THEN 'schema' WHEN data_lines = 0 THEN 'empty'
            WHEN distinct_lines < data_lines THEN 'duplicate' WHEN fault IS NOT NULL THEN fault
            WHEN n_labels < 2 THEN 'labels' ELSE 'ok' END AS verdict,
       CASE WHEN verdict IN ('missing', 'type', 'bounds', 'domain') THEN column_name END AS column_name
FROM files LEFT JOIN first_faults USING (file_id)
