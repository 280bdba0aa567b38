SELECT fold, column_name, category,
       CASE WHEN fitting_rows > 0
            THEN row_number() OVER (PARTITION BY fold, fitting_rows > 0 ORDER BY place, category) - 1
       END::INT AS feature_index,
       fitting_rows, validation_rows
FROM (SELECT held::INT AS fold, column_name, category, count(*) FILTER (cells.fold <> held) AS fitting_rows,
             count(*) FILTER (cells.fold = held) AS validation_rows
      FROM (SELECT *, unnest(range(5)) AS held FROM @train_level_cells) cells GROUP BY held, column_name, category)
JOIN @study_columns USING (column_name)
