-- with: exact_sales
SELECT shop, category, count(*) AS n_sales, sum(amount)::DECIMAL(28, 2) AS total
FROM exact_sales
GROUP BY shop, category
