-- with: word_count
SELECT upper(regexp_replace(form, '[^a-zA-Z0-9]', '', 'g')) AS word, sum(uses)::BIGINT AS n,
       count(*) AS forms, first(form ORDER BY uses DESC, form) AS top_form, max(uses) AS top_n
FROM word_count AS written (form, uses)
GROUP BY word
