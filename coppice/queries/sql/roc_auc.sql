WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY run_id, model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, model_name, score) - 1) / 2 AS mid_rank
  FROM @usable_predictions WHERE side = 'test' AND score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT run_id, model_name, sum(y_true)::BIGINT AS yes_rows, sum(1 - y_true)::BIGINT AS no_rows,
       (avg(mid_rank) FILTER (y_true = 1) - (yes_rows + 1) / 2) / nullif(no_rows, 0) AS roc_auc
FROM ranked GROUP BY run_id, model_name
