SELECT shop, category, sum(amount) AS total
FROM (
    SELECT shop, unnest(totals, recursive := true)
    FROM (SELECT DISTINCT ON (summary_id) shop, totals FROM till_summaries)
)
WHERE category IS NOT NULL AND amount IS NOT NULL
GROUP BY shop, category
