-- Folds whose scores all lie from 0 to 1, each once.
-- NaN is ruled out by name, because the Parquet statistics that may settle a range test ignore it.
SELECT DISTINCT * FROM fold_scores
WHERE COLUMNS(* EXCLUDE (candidate_id, fold)) BETWEEN 0 AND 1 AND NOT isnan(COLUMNS(* EXCLUDE (candidate_id, fold)))
