WITH records AS (
  SELECT run_id, model_name, map(list(metric), list(metric_value)) AS found FROM @stream_metric_store GROUP BY ALL
)
SELECT run_id, metric, baseline[metric] AS baseline_value, tuned[metric] AS tuned_value,
       tuned_value - baseline_value AS difference,
       CASE WHEN difference > 1e-8 THEN 'increased' WHEN difference < -1e-8 THEN 'decreased'
            WHEN difference IS NOT NULL THEN 'unchanged' END AS direction
FROM (SELECT run_id, b.found AS baseline, t.found AS tuned,
             unnest(['accuracy', 'error_rate', 'precision', 'recall', 'f1_score', 'roc_auc', 'depth',
             'leaves']) AS metric
      FROM records b JOIN records t USING (run_id) WHERE b.model_name = 'baseline' AND t.model_name = 'tuned')
