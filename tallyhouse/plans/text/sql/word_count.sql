-- with: tokenize_whitespace
SELECT word, count(*) AS n FROM tokenize_whitespace GROUP BY word
