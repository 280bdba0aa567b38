SELECT run_id, goal, model_name, accuracy, f1_score, count(*) OVER (PARTITION BY run_id, goal)::INT AS n_models
FROM (SELECT *, unnest(['accuracy', 'f1_score']) AS goal FROM @metric_records)
WHERE accuracy IS NOT NULL AND f1_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, goal ORDER BY CASE goal WHEN 'accuracy' THEN accuracy END DESC,
       f1_score DESC,
                           list_position(['baseline', 'tuned', 'pruned', 'weighted'], model_name) NULLS LAST,
                           model_name) = 1
