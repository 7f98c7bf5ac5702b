-- with: typed_phrases
SELECT *, count(*) OVER (PARTITION BY search_id) AS n_words
FROM (SELECT DISTINCT search_id, unnest(phrase) AS word FROM typed_phrases)
ANTI JOIN stop_list USING (word)
