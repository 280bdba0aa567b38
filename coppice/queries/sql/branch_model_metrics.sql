WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY branch_id, model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY branch_id, model_name, score) - 1) / 2 AS mid_rank
  FROM @scored_contacts
)
SELECT branch_id, model_name, count(*) AS n_rows, sum(y_true)::BIGINT AS yes_rows,
       avg((y_true = y_pred)::INT) AS accuracy,
       sum(y_true * y_pred) / greatest(sum(y_pred), 1) AS precision_score,
       sum(y_true * y_pred) / greatest(sum(y_true), 1) AS recall_score,
       2 * sum(y_true * y_pred) / greatest(sum(y_true + y_pred), 1) AS f1_score,
       (avg(mid_rank) FILTER (y_true = 1) - (yes_rows + 1) / 2) / nullif(n_rows - yes_rows, 0) AS roc_auc,
       row_number() OVER (PARTITION BY branch_id ORDER BY f1_score DESC,
                          list_position(['baseline', 'tuned', 'pruned', 'weighted'], model_name) NULLS LAST,
                          model_name) = 1 AS is_best
FROM ranked GROUP BY branch_id, model_name
