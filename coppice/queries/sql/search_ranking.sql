WITH scored AS (
  SELECT candidate_id, max(f1_score) FILTER (fold = 0) AS f1_0, max(f1_score) FILTER (fold = 1) AS f1_1,
         max(f1_score) FILTER (fold = 2) AS f1_2, max(f1_score) FILTER (fold = 3) AS f1_3,
         max(f1_score) FILTER (fold = 4) AS f1_4, avg(f1_score) AS mean_f1
  FROM @usable_folds GROUP BY candidate_id
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY run_id ORDER BY round(mean_f1, 9) DESC)::INT AS f1_rank
  FROM candidates JOIN scored USING (candidate_id) WHERE study = 'grid'
)
SELECT candidate_id, run_id, max_depth, min_samples_split, min_samples_leaf, f1_0, f1_1, f1_2, f1_3, f1_4, mean_f1,
       f1_rank,
       row_number() OVER (PARTITION BY run_id ORDER BY f1_rank, max_depth NULLS LAST, min_samples_split,
                                                       min_samples_leaf, candidate_id)::INT AS list_position,
       row_number() OVER (PARTITION BY run_id ORDER BY f1_rank, candidate_order, candidate_id) = 1 AS selected
FROM ranked
