-- with: postings, search_terms
WITH weights AS (
    SELECT word, file_name,
           ln(1 + (documents - holding + 0.5) / (holding + 0.5))
               * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * length / (all_words / documents))) AS weight
    FROM (
        SELECT *, count(DISTINCT file_name) OVER () AS documents, sum(n) OVER () AS all_words,
               count(*) OVER (PARTITION BY word) AS holding,
               sum(n) OVER (PARTITION BY file_name)::DOUBLE AS length
        FROM postings
    )
), scores AS (
    SELECT search_id, file_name, sum(weight) AS score
    FROM search_terms JOIN weights USING (word)
    GROUP BY search_id, file_name
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, file_name)::INTEGER
           AS place,
       file_name, score
FROM scores
QUALIFY place <= 10
