WITH classes AS (
  SELECT run_id, model_name, ['no', 'yes'][label + 1] AS row_label, label + 1 AS row_order,
         count(*) FILTER (y_true = label AND y_pred = label) AS hits, count(*) FILTER (y_true = label) AS support,
         hits / greatest(count(*) FILTER (y_pred = label), 1) AS precision_score,
         hits / greatest(support, 1) AS recall_score,
         2 * hits / greatest(support + count(*) FILTER (y_pred = label), 1) AS f1_score
  FROM (SELECT *, unnest([0, 1]) AS label FROM @usable_predictions WHERE side = 'test') GROUP BY run_id, model_name,
         label
)
SELECT run_id, model_name, row_label, row_order, precision_score, recall_score, f1_score, support FROM classes
UNION ALL
SELECT run_id, model_name, 'accuracy', 3, NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id, model_name
UNION ALL
SELECT run_id, model_name, 'macro avg', 4, avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY run_id, model_name
UNION ALL
SELECT run_id, model_name, 'weighted avg', 5, weighted_avg(precision_score, support),
       weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY run_id, model_name
