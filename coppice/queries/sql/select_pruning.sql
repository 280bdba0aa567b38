WITH winners AS (
  SELECT run_id, criterion, candidate_id, ccp_alpha, mean_f1, mean_recall, leaves, nodes
  FROM candidates JOIN @cv_summary USING (candidate_id, run_id, study)
  WHERE study = 'pruning' AND cv_folds > 0 AND isfinite(ccp_alpha) AND ccp_alpha > 0
  QUALIFY row_number() OVER (PARTITION BY run_id, criterion ORDER BY round(mean_f1, 9) DESC, round(mean_recall, 9) DESC,
                             leaves NULLS LAST, nodes NULLS LAST, ccp_alpha, candidate_id) = 1
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round(mean_f1, 9) DESC, round(mean_recall, 9) DESC,
                             leaves NULLS LAST, nodes NULLS LAST, criterion <> 'gini', criterion <> 'entropy',
                             criterion) = 1 AS selected
FROM winners
