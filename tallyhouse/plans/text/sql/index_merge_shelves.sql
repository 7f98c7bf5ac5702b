-- with: indexed_words, postings
SELECT word, shelves, count(*) AS documents, sum(n)::BIGINT AS n,
       first(file_name ORDER BY n DESC, file_name) AS top_file, max(n) AS top_n
FROM postings
JOIN (SELECT word, count(DISTINCT shelf) AS shelves FROM indexed_words GROUP BY word) USING (word)
GROUP BY word, shelves
