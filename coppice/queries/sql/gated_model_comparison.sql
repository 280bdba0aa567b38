WITH records AS (
  SELECT run_id, model_name, map(list(section_name || '.' || metric), list(metric_value)) AS found
  FROM @artifact_metrics GROUP BY ALL
), sound AS (
  SELECT r.run_id, model_name, list_position(['baseline', 'tuned', 'pruned', 'weighted'], model_name) AS model_order,
         found['metrics.accuracy'] AS accuracy, found['metrics.error_rate'] AS error_rate,
         found['metrics.precision'] AS precision_score, found['metrics.recall'] AS recall_score,
         found['metrics.f1_score'] AS f1_score, found['metrics.roc_auc'] AS roc_auc,
         trunc(found['tree_complexity.depth'])::BIGINT AS depth,
         trunc(found['tree_complexity.leaves'])::BIGINT AS leaves,
         trunc(found['tree_complexity.nodes'])::BIGINT AS nodes
  FROM records r JOIN @identity_mismatches i ON i.run_id = r.run_id AND artifact_name = model_name AND verdict = 'ok'
)
SELECT * FROM sound WHERE COLUMNS(*) IS NOT NULL QUALIFY count(*) OVER (PARTITION BY run_id) = 4
