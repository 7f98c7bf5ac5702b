-- with: search_ranked, word_occurrences
SELECT search_id, place, file_name, folder, line_no, count(DISTINCT word) AS matched, line
FROM search_ranked
JOIN search_terms USING (search_id)
JOIN word_occurrences USING (file_name, word)
JOIN text_lines USING (folder, file_name, line_no)
GROUP BY search_id, place, file_name, folder, line_no, line
QUALIFY row_number() OVER (PARTITION BY search_id, place ORDER BY matched DESC, folder, line_no) = 1
