-- with: word_occurrences
SELECT word, folder, file_name, count(*) AS n, string_agg(place, ',' ORDER BY place) AS positions
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no, place_in_line)
               AS place
    FROM word_occurrences
) ANTI JOIN stop_list USING (word)
GROUP BY word, folder, file_name
