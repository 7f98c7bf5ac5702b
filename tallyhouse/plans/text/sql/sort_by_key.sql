-- with: word_count
SELECT * FROM word_count ORDER BY word
