-- with: indexed_words
WITH own AS (
    SELECT folder, file_name, shelf AS present, word, count(*) AS n,
           sum(n) OVER (PARTITION BY folder, file_name) AS length
    FROM indexed_words
    WHERE shelf <> 'inbox'
    GROUP BY folder, file_name, shelf, word
), model AS (
    SELECT present AS shelf, word, sum(n) AS on_shelf,
           sum(on_shelf) OVER (PARTITION BY present) AS shelf_size,
           sum(on_shelf) OVER (PARTITION BY word) AS overall,
           sum(on_shelf) OVER () AS overall_size
    FROM own
    GROUP BY present, word
), scores AS (
    SELECT folder, file_name, present, shelf,
           round(sum(n * ln(
               if(shelf = present, (on_shelf - n) / (shelf_size - length), on_shelf / shelf_size)
                   / ((overall - n) / (overall_size - length)) + 1
           )), 6) AS score
    FROM own JOIN model USING (word)
    WHERE shelf <> present OR on_shelf > n
    GROUP BY folder, file_name, present, shelf
)
SELECT folder, file_name, present AS shelf,
       first(scores.shelf ORDER BY score DESC, scores.shelf) AS suggested,
       max(score) - coalesce(max(score) FILTER (scores.shelf = present), 0) AS margin
FROM scores
GROUP BY folder, file_name, present
HAVING margin >= 5
