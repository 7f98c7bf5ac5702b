-- with: tokenize_normalized, drop_stop_words
SELECT (SELECT count(*) FROM drop_stop_words) AS counted,
       (SELECT count(*) FROM tokenize_normalized SEMI JOIN stop_list USING (word)) AS skipped,
       (SELECT count(*) FROM stop_list) AS words_loaded
