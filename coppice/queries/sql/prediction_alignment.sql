WITH held_out AS (
  SELECT DISTINCT * FROM predictions WHERE side = 'test'
), compared AS (
  SELECT *, (SELECT count(DISTINCT row_id) FROM held_out o WHERE o.run_id = p.run_id) AS run_rows,
         EXISTS (FROM held_out o WHERE o.run_id = p.run_id AND o.row_id = p.row_id
                                   AND o.y_true IS DISTINCT FROM p.y_true) AS in_conflict
  FROM held_out p
)
SELECT run_id, model_name, count(*) AS n_rows, max(run_rows) - n_rows AS missing_rows,
       n_rows - count(*) FILTER (y_true IN (0, 1) AND y_pred IN (0, 1)) AS bad_label_rows,
       count(*) FILTER (in_conflict) AS conflict_rows,
       n_rows - count(*) FILTER (score BETWEEN 0 AND 1 AND NOT isnan(score)) AS bad_score_rows,
       greatest(missing_rows, bad_label_rows, conflict_rows, bad_score_rows) = 0
         AND count(DISTINCT y_true) = 2 AS is_aligned
FROM compared GROUP BY run_id, model_name
