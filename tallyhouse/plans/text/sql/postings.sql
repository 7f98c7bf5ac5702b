-- with: indexed_words
SELECT word, file_name, count(*) AS n FROM indexed_words GROUP BY word, file_name
