SELECT run_id, model_name, count(*) AS n_rows, avg((y_true = y_pred)::INT) AS accuracy, 1 - accuracy AS error_rate,
       sum(y_true * y_pred) / greatest(sum(y_pred), 1) AS precision_score,
       sum(y_true * y_pred) / greatest(sum(y_true), 1) AS recall_score,
       2 * sum(y_true * y_pred) / greatest(sum(y_true + y_pred), 1) AS f1_score,
       CASE WHEN avg(y_true) > 0.5 THEN 'yes' ELSE 'no' END AS majority_class,
       greatest(avg(y_true), avg(1 - y_true)) AS majority_accuracy, accuracy - majority_accuracy AS majority_gap
FROM @usable_predictions WHERE side = 'test' GROUP BY run_id, model_name
