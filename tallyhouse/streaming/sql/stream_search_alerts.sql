-- with: revision_words, search_terms
SELECT revision_id, search_id, file_name
FROM revision_words JOIN search_terms USING (word)
GROUP BY revision_id, search_id, file_name, n_words
HAVING count(DISTINCT word) = n_words
