-- Each valid contact with its side, its true class and the prediction of each live tree.
SELECT *, (y = 'yes')::INT AS y_true FROM @split_contacts JOIN @score_contacts USING (row_id)
