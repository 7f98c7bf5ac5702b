-- with: render_sorted_map
SELECT rendered AS map_text, count(DISTINCT summary_id) AS summaries, min(summary_id) AS first_id,
       row_number() OVER (ORDER BY rendered) AS position
FROM render_sorted_map
WHERE rendered IS NOT NULL
GROUP BY rendered
