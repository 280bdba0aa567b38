SELECT run_id, model_name, metric, report.written_at AS reported_at,
       last(metric_value ORDER BY e.written_at, entry_id) FILTER (e.written_at <= report.written_at) AS reported_value,
       last(metric_value ORDER BY e.written_at, entry_id) AS current_value
FROM @numbered_entries e JOIN @artifact_store_merge report USING (run_id)
WHERE artifact_name = 'report'
  AND metric IN ('accuracy', 'error_rate', 'precision', 'recall', 'f1_score', 'roc_auc', 'depth', 'leaves', 'nodes')
GROUP BY run_id, model_name, metric, report.written_at
HAVING (reported_value IS NULL) <> (current_value IS NULL) OR abs(reported_value - current_value) > 5e-7
