-- with: render_sorted_map
SELECT DISTINCT shop, rendered AS map_key FROM render_sorted_map
