-- with: word_occurrences
WITH pairs AS (
    SELECT first_word, second_word, count(*) AS n
    FROM (
        SELECT word AS first_word,
               lead(word) OVER (PARTITION BY folder, file_name, line_no ORDER BY place_in_line)
                   AS second_word
        FROM word_occurrences
    )
    WHERE second_word IS NOT NULL
    GROUP BY first_word, second_word
)
SELECT *,
       n * sum(n) OVER ()
           / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word))
           AS lift
FROM pairs
QUALIFY n >= 5
    AND first_word NOT IN (SELECT word FROM stop_list)
    AND second_word NOT IN (SELECT word FROM stop_list)
