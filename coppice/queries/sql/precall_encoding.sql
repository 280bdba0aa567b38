WITH vocabulary AS (
  SELECT column_name, category, (row_number() OVER (ORDER BY feature_index) - 1)::INT AS feature_index
  FROM @onehot_vocabulary WHERE column_name <> 'duration'
), cells AS (
  UNPIVOT (SELECT DISTINCT prospect_id, COLUMNS(* EXCLUDE (prospect_id))::VARCHAR FROM prospects
           WHERE COLUMNS(['age', 'balance', 'call_day', 'campaign', 'pdays', 'previous']) IS NOT NULL)
  ON COLUMNS(* EXCLUDE (prospect_id)) INTO NAME column_name VALUE cell
)
SELECT prospect_id, (SELECT count(*) FROM vocabulary)::INT AS n_features, (9 - count(category))::INT AS unseen_columns,
       coalesce(list(feature_index ORDER BY feature_index) FILTER (cell <> '0'), []) AS indices,
       coalesce(list(CASE WHEN category IS NULL THEN cell::DOUBLE ELSE 1 END ORDER BY feature_index)
                FILTER (cell <> '0'), []) AS amounts
FROM cells JOIN vocabulary USING (column_name)
WHERE cell = category OR category IS NULL
GROUP BY prospect_id
