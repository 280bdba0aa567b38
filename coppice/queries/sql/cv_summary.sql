SELECT candidate_id, run_id, study, count(fold)::INT AS cv_folds,
       avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
       avg(precision_score) AS mean_precision, stddev_pop(precision_score) AS std_precision,
       avg(recall_score) AS mean_recall, stddev_pop(recall_score) AS std_recall,
       avg(f1_score) AS mean_f1, stddev_pop(f1_score) AS std_f1,
       avg(roc_auc) AS mean_roc_auc, stddev_pop(roc_auc) AS std_roc_auc,
       1 - mean_accuracy AS cv_error_rate, avg(train_f1) - mean_f1 AS train_cv_f1_gap
FROM candidates LEFT JOIN @usable_folds USING (candidate_id) GROUP BY candidate_id, run_id, study
