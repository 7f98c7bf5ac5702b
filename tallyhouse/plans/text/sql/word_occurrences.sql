-- with: line_words
SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place_in_line
FROM line_words
