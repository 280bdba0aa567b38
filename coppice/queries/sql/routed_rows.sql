-- The live leaves of every valid contact, and the pre-call leaf of every prospect that has all its numbers.
WITH RECURSIVE nodes AS MATERIALIZED (
  FROM @linked_nodes WHERE is_live
), people AS MATERIALIZED (
  SELECT coalesce(row_id, prospect_id) AS id, row_id IS NULL AS is_prospect, *
  FROM (FROM @valid_contacts
        UNION ALL BY NAME
        SELECT DISTINCT * FROM prospects
        WHERE COLUMNS(['age', 'balance', 'call_day', 'campaign', 'pdays', 'previous']) IS NOT NULL)
), walk AS (
  SELECT id, is_prospect, node_id
  FROM people JOIN nodes ON NOT is_prospect OR model_name = 'precall'
  WHERE is_root
  UNION ALL
  SELECT id, is_prospect,
         CASE WHEN threshold < CASE feature WHEN 'age' THEN age WHEN 'balance' THEN balance
           WHEN 'call_day' THEN call_day
                                 WHEN 'duration' THEN duration WHEN 'campaign' THEN campaign WHEN 'pdays' THEN pdays
                                 WHEN 'previous' THEN previous END
                OR category = CASE feature WHEN 'job' THEN job WHEN 'marital' THEN marital
                  WHEN 'education' THEN education
                                WHEN 'in_default' THEN in_default WHEN 'housing' THEN housing WHEN 'loan' THEN loan
                                WHEN 'contact' THEN contact WHEN 'call_month' THEN call_month
                                WHEN 'poutcome' THEN poutcome END
              THEN right_id ELSE left_id END
  FROM walk JOIN nodes USING (node_id) JOIN people USING (id, is_prospect) WHERE feature IS NOT NULL
)
SELECT id, is_prospect, model_name, node_id AS leaf_id, weight_yes / (weight_no + weight_yes) AS score,
       (weight_yes > weight_no)::INT AS y_pred
FROM walk JOIN nodes USING (node_id) WHERE feature IS NULL
