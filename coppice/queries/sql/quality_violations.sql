WITH cells AS (
  FROM (SELECT COLUMNS(* EXCLUDE (row_id, branch_id, called_at, received_at))::VARCHAR FROM contacts)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), rules AS (
  SELECT *, unnest(['missing', CASE WHEN low IS NOT NULL THEN 'below_min' END,
                    CASE WHEN high IS NOT NULL THEN 'above_max' END,
                    CASE WHEN levels IS NOT NULL THEN 'domain' END]) AS rule_name
  FROM @study_columns
)
SELECT rules.column_name, rule_name,
       count(cells.column_name) FILTER (
         CASE rule_name WHEN 'missing' THEN cell IS NULL WHEN 'below_min' THEN cell::BIGINT < low
                        WHEN 'above_max' THEN cell::BIGINT > high ELSE NOT list_contains(levels, cell) END
       ) AS violations,
       count(cells.column_name) AS checked_rows
FROM rules LEFT JOIN cells ON cells.column_name = rules.column_name
WHERE rule_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'row_id', 'repeated', count(*) - count(DISTINCT row_id), count(*) FROM contacts
