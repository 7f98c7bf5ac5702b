-- with: word_occurrences
SELECT word, count(file_name) AS n, count(DISTINCT file_name) AS documents,
       if(n > 0, 'USED', 'UNUSED') AS verdict
FROM (SELECT DISTINCT word FROM stop_list) LEFT JOIN word_occurrences USING (word)
GROUP BY word
UNION ALL
SELECT word, count(*), count(DISTINCT file_name), 'CANDIDATE'
FROM word_occurrences ANTI JOIN stop_list USING (word)
GROUP BY word
HAVING count(DISTINCT file_name) >= (SELECT count(DISTINCT file_name) / 2 FROM text_lines)
