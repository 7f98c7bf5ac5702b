-- with: indexed_words
SELECT shelf, row_number() OVER (PARTITION BY shelf ORDER BY n DESC, word)::INTEGER AS place,
       word, n,
       (n / sum(n) OVER (PARTITION BY shelf)) / (sum(n) OVER (PARTITION BY word) / sum(n) OVER ())
           AS lift
FROM (SELECT shelf, word, count(*) AS n FROM indexed_words GROUP BY shelf, word)
QUALIFY place <= 20
