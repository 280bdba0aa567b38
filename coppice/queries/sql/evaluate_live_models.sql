WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_name, side ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, side, score) - 1) / 2 AS mid_rank,
         CASE WHEN side = 'test' THEN 2 * y_true + y_pred END AS cell
  FROM @scored_contacts
), sizes AS (
  SELECT model_name, max(depth) AS depth, count(*) FILTER (is_leaf) AS leaves, count(*) AS nodes
  FROM @placed_nodes WHERE is_live GROUP BY model_name
)
SELECT model_name, count(*) FILTER (cell = 0) AS tn, count(*) FILTER (cell = 1) AS fp,
       count(*) FILTER (cell = 2) AS fn, count(*) FILTER (cell = 3) AS tp,
       (tn + tp) / nullif(count(cell), 0) AS accuracy, 1 - accuracy AS error_rate,
       tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
       (avg(mid_rank) FILTER (cell >= 2) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc,
       avg((y_true = y_pred)::INT) FILTER (side = 'train') AS train_accuracy, train_accuracy - accuracy AS accuracy_gap,
       depth, leaves, nodes
FROM sizes LEFT JOIN ranked USING (model_name) GROUP BY model_name, depth, leaves, nodes
