-- with: drop_stop_words
SELECT word, part,
       '{' || string_agg('{' || file_name || ':' || n || '}', ',' ORDER BY file_name) || '}'
           AS postings
FROM (
    SELECT word, file_name, count(*) AS n,
           (row_number() OVER (PARTITION BY word ORDER BY file_name) - 1) // 100000 AS part
    FROM drop_stop_words
    GROUP BY word, file_name
)
GROUP BY word, part
