WITH vocabulary AS @onehot_vocabulary, cells AS (
  UNPIVOT (SELECT row_id, side, y, COLUMNS(* EXCLUDE (row_id, side, y))::VARCHAR
           FROM @split_contacts WHERE side IS NOT NULL)
  ON COLUMNS(* EXCLUDE (row_id, side, y)) INTO NAME column_name VALUE cell
)
SELECT row_id, side, (y = 'yes')::INT AS target, (SELECT count(*) FROM vocabulary)::INT AS n_features,
       list(feature_index ORDER BY feature_index) AS indices,
       list(CASE WHEN category IS NULL THEN cell::DOUBLE ELSE 1 END ORDER BY feature_index) AS amounts
FROM cells JOIN vocabulary USING (column_name)
WHERE cell = category OR category IS NULL AND cell <> '0'
GROUP BY row_id, side, y
