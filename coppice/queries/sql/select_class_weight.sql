WITH listed AS (
  SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY candidate_order, candidate_id) - 1)::INT AS list_position,
         TRY_CAST(class_weight AS JSON) AS weight
  FROM candidates WHERE study = 'weight'
)
SELECT run_id, candidate_id, candidate_order, list_position,
       CASE WHEN json_type(weight) = 'NULL' THEN 'None' WHEN (weight ->> '$') = 'balanced' THEN 'balanced'
            WHEN json_type(weight, '$."1"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN 'no=1, yes=' || printf('%.15g', (weight ->> '$."1"')::DOUBLE) END AS weight_label,
       mean_f1, mean_recall
FROM listed JOIN @cv_summary USING (candidate_id, run_id) WHERE cv_folds > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(mean_f1, 9) DESC, round(mean_recall, 9) DESC,
       list_position) = 1
