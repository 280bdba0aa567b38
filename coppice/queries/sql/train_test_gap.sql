SELECT run_id, model_name, count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'test') AS test_rows,
       avg((y_true = y_pred)::INT) FILTER (side = 'train') AS train_accuracy,
       avg((y_true = y_pred)::INT) FILTER (side = 'test') AS test_accuracy,
       train_accuracy - test_accuracy AS accuracy_gap,
       coalesce(round(accuracy_gap, 12) >= 0.05 AND round(train_accuracy, 12) >= 0.99, false) AS is_overfit
FROM @usable_predictions WHERE side IN ('train', 'test') GROUP BY run_id, model_name
