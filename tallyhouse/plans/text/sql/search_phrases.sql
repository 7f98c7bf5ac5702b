-- with: word_occurrences, typed_phrases
SELECT search_id, folder, file_name, count(*) AS hits, min(line_no) AS first_line_no
FROM (
    SELECT search_id, folder, file_name, line_no
    FROM (
        SELECT search_id, len(phrase) AS n_words, unnest(phrase) AS word,
               generate_subscripts(phrase, 1) AS place_in_phrase
        FROM typed_phrases
    ) JOIN word_occurrences USING (word)
    GROUP BY search_id, n_words, folder, file_name, line_no, place_in_line - place_in_phrase
    HAVING count(*) = n_words
)
GROUP BY search_id, folder, file_name
