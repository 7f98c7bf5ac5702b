-- with: tokenize_normalized
SELECT * FROM tokenize_normalized ANTI JOIN stop_list USING (word)
