SELECT model_name, date_trunc('month', called_at)::DATE AS month_start,
       count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn, count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
       count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn, count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp,
       (tn + tp) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM @scored_contacts WHERE called_at IS NOT NULL GROUP BY model_name, month_start
