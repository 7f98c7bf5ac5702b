-- with: indexed_words, revision_words
SELECT word, file_name, count(*) AS n
FROM (
    SELECT word, file_name FROM indexed_words ANTI JOIN text_revisions USING (folder, file_name)
    UNION ALL
    SELECT word, file_name FROM revision_words WHERE is_latest
)
GROUP BY word, file_name
