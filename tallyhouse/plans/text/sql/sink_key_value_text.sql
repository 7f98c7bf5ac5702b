-- with: word_count_alnum
SELECT word || chr(9) || n AS line FROM word_count_alnum
