SELECT column_name, found_text, count(*) AS n_rows, min(row_id) AS first_row_id
FROM (UNPIVOT (SELECT DISTINCT * FROM contacts)
      ON job, marital, education, in_default, housing, loan, contact, call_month, poutcome, y
      INTO NAME column_name VALUE found_text)
JOIN @study_columns USING (column_name)
WHERE NOT list_contains(levels, found_text) GROUP BY ALL
