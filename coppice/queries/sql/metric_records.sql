SELECT run_id, model_name, found['accuracy'] AS accuracy, found['error_rate'] AS error_rate,
       found['precision'] AS precision_score, found['recall'] AS recall_score,
       found['f1_score'] AS f1_score, found['roc_auc'] AS roc_auc, TRY_CAST(trunc(found['depth']) AS BIGINT) AS depth,
       TRY_CAST(trunc(found['leaves']) AS BIGINT) AS leaves, TRY_CAST(trunc(found['nodes']) AS BIGINT) AS nodes
FROM (SELECT run_id, model_name, map(list(metric), list(metric_value)) AS found FROM @stream_metric_store GROUP BY ALL)
