-- with: postings
WITH words AS (
    SELECT word, count(*) AS documents, sum(n)::BIGINT AS n FROM postings GROUP BY word
), beginnings AS (
    SELECT left(word, unnest(range(1, length(word) + 1))) AS typed, * FROM words
)
SELECT typed,
       row_number() OVER (PARTITION BY typed ORDER BY documents DESC, n DESC, word)::INTEGER
           AS place,
       word, documents, n
FROM beginnings
QUALIFY place <= 5
