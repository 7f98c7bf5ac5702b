-- with: word_occurrences
SELECT * FROM word_occurrences ANTI JOIN stop_list USING (word)
