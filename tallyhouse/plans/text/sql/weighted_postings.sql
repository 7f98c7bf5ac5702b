-- with: postings
SELECT *, n * ln(count(DISTINCT file_name) OVER () / count(*) OVER (PARTITION BY word)) AS score
FROM postings
