WITH cells AS (
  FROM (SELECT DISTINCT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM contacts)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), faults AS (
  SELECT row_id, list(column_name ORDER BY place) FILTER (
           cell IS NULL OR CASE WHEN levels IS NULL THEN cell::BIGINT < low OR cell::BIGINT > high
                                ELSE NOT list_contains(levels, cell) END) AS found
  FROM cells JOIN @study_columns USING (column_name) GROUP BY row_id
)
SELECT row_id, found IS NULL AS accepted, coalesce(found, []) AS bad_columns FROM faults
