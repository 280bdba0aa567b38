SELECT column_name, count(amount) AS n_rows, min(amount) AS min_value, avg(amount) AS mean_value,
       quantile_cont(amount, 0.5) AS median_value, max(amount) AS max_value
FROM @study_columns LEFT JOIN @number_cells USING (column_name)
WHERE levels IS NULL GROUP BY column_name
