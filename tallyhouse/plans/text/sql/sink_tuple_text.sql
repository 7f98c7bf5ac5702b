-- with: word_count_alnum
SELECT '(' || word || ',' || n || ')' AS line FROM word_count_alnum
