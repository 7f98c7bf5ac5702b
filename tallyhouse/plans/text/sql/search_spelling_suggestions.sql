-- with: indexed_words, search_terms
WITH vocabulary AS (
    SELECT word, count(*) AS n FROM indexed_words GROUP BY word
), candidates AS (
    SELECT typed, word AS suggestion, levenshtein(typed, word)::INTEGER AS distance, n
    FROM (SELECT DISTINCT word AS typed FROM search_terms ANTI JOIN vocabulary USING (word))
    JOIN vocabulary ON levenshtein(typed, word) <= 2
)
SELECT typed,
       row_number() OVER (PARTITION BY typed ORDER BY distance, n DESC, suggestion)::INTEGER
           AS place,
       suggestion, distance, n
FROM candidates
QUALIFY place <= 3
