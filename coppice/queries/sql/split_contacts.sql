-- Valid contacts with their side and fold in the saved split; both are null for unlisted ones.
SELECT c.*,
       CASE WHEN is_test THEN 'test' WHEN first_fold IS NOT NULL THEN 'train' END AS side,
       CASE WHEN NOT is_test THEN first_fold END AS fold
FROM @valid_contacts c
LEFT JOIN (
  SELECT row_id, count(*) FILTER (side = 'test') > 0 AS is_test,
         min(fold) FILTER (side = 'train' AND fold BETWEEN 0 AND 4) AS first_fold
  FROM saved_split GROUP BY row_id
) USING (row_id)
