-- with: revision_words
SELECT word, file_name, count(*) AS n FROM revision_words WHERE is_latest GROUP BY word, file_name
