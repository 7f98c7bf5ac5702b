-- with: drop_stop_words
SELECT word,
       '{' || string_agg('{' || file_name || ':' || n || '}', ',' ORDER BY file_name) || '}'
           AS postings
FROM (SELECT word, file_name, count(*) AS n FROM drop_stop_words GROUP BY word, file_name)
GROUP BY word
