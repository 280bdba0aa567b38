-- Metric entries with aliases resolved and their text read as a number.
SELECT run_id, model_name,
       CASE metric WHEN 'tree_depth' THEN 'depth' WHEN 'number_of_leaves' THEN 'leaves' WHEN 'node_count' THEN 'nodes'
                   ELSE metric END AS metric,
       entry_id, written_at, metric_text,
       CASE WHEN regexp_full_match(metric_text, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(metric_text AS DOUBLE)) THEN metric_text::DOUBLE END AS metric_value
FROM metric_entries
