WITH valid AS (SELECT row_id FROM @valid_contacts),
     train AS (SELECT DISTINCT row_id FROM saved_split WHERE side = 'train'),
     test AS (SELECT DISTINCT row_id FROM saved_split WHERE side = 'test')
SELECT *, overlap_ids = 0 AS is_disjoint, unlisted_ids = 0 AS is_complete, is_disjoint AND is_complete AS passed
FROM (SELECT
  (SELECT count(*) FROM train) AS train_ids,
  (SELECT count(*) FROM test) AS test_ids,
  (SELECT count(*) FROM (FROM train INTERSECT FROM test)) AS overlap_ids,
  (SELECT count(DISTINCT row_id) FROM saved_split WHERE side IS NULL OR side NOT IN ('train', 'test')) AS bad_side_ids,
  (SELECT count(*) FROM (SELECT row_id FROM saved_split WHERE side = 'train' GROUP BY row_id
                         HAVING count(DISTINCT fold) > 1 OR bool_or(fold IS NULL OR fold NOT BETWEEN 0 AND 4))
  ) AS bad_fold_ids,
  (SELECT count(*) FROM (SELECT row_id FROM saved_split EXCEPT FROM valid)) AS stray_ids,
  (SELECT count(*) FROM (FROM valid EXCEPT FROM train EXCEPT FROM test)) AS unlisted_ids)
