-- Predictions with legal labels, each once.
SELECT DISTINCT * FROM predictions WHERE y_true IN (0, 1) AND y_pred IN (0, 1)
