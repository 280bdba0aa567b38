SELECT run_id, model_name, ['no', 'yes'][cell // 2 + 1] AS true_label, ['no', 'yes'][cell % 2 + 1] AS predicted_label,
       count(*) FILTER (2 * y_true + y_pred = cell) AS n_rows
FROM (SELECT *, unnest(range(4)) AS cell FROM @usable_predictions WHERE side = 'test') GROUP BY ALL
