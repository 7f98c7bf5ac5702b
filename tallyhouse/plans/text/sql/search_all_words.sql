-- with: postings, search_terms
SELECT search_id, file_name, sum(n)::BIGINT AS hits
FROM search_terms JOIN postings USING (word)
GROUP BY search_id, file_name, n_words
HAVING count(*) = n_words
