WITH cells AS (
  FROM (SELECT DISTINCT * FROM contacts)
  UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (job, marital, education, in_default, housing, loan, contact, call_month, poutcome))
)
SELECT column_name, count(DISTINCT cell) + least(count(row_id) - count(cell), 1) AS n_levels,
       count(row_id) - count(cell) AS null_rows, count(*) FILTER (cell = 'unknown') AS unknown_rows,
       100 * unknown_rows / nullif(count(row_id), 0) AS unknown_percent
FROM @study_columns LEFT JOIN cells USING (column_name)
WHERE levels IS NOT NULL AND column_name <> 'y' GROUP BY column_name
