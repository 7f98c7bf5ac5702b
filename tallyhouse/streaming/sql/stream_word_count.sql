-- with: word_count_alnum
SELECT * FROM word_count_alnum
