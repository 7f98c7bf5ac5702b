-- with: weighted_postings
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word)::INTEGER
           AS place,
       word, n, score
FROM weighted_postings
QUALIFY place <= 10
