-- with: exact_category_totals
SELECT shop,
       row_number() OVER (PARTITION BY shop ORDER BY total DESC, category)::INTEGER AS place,
       category, total,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY shop), 0)::DOUBLE AS share
FROM exact_category_totals
QUALIFY place <= 3
