WITH features AS (
  SELECT column_name, category, count(*) AS train_rows FROM @train_level_cells GROUP BY ALL
  UNION ALL
  SELECT column_name, NULL, (SELECT count(*) FROM @split_contacts WHERE side = 'train')
  FROM @study_columns WHERE levels IS NULL
)
SELECT (row_number() OVER (ORDER BY category IS NULL, place, category) - 1)::INT AS feature_index,
       concat_ws('_', column_name, category) AS feature_name, column_name, category, train_rows
FROM features JOIN @study_columns USING (column_name)
