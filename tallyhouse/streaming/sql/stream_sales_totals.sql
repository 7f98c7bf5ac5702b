-- with: exact_category_totals
SELECT * FROM exact_category_totals
