-- with: exact_category_totals
SELECT shop,
       '{' || string_agg('{' || category || ':' || total || '}', ',' ORDER BY category) || '}'
           AS report
FROM exact_category_totals
GROUP BY shop
