-- with: word_occurrences
SELECT word, n, row_number() OVER by_count AS place,
       sum(n) OVER by_count / sum(n) OVER () AS coverage
FROM (SELECT word, count(*) AS n FROM word_occurrences GROUP BY word)
WINDOW by_count AS (ORDER BY n DESC, word)
