-- with: tokenize_normalized
SELECT upper(word) AS word, count(*) AS n FROM tokenize_normalized GROUP BY ALL
