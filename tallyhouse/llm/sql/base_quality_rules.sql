-- with: document_words, placed_words
WITH runs AS (
    SELECT *, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS run
    FROM placed_words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS recurs FROM runs
), covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeated
    FROM judged
), word_counts AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (repeated) AS n_repeat_words
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
), text_counts AS (
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS worded_lines
    FROM documents
)
SELECT doc_id, n_words, word_chars, n_symbols,
    len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM word_counts JOIN text_counts USING (doc_id)
