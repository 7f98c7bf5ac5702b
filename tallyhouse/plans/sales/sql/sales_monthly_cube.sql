-- with: dated_sales
SELECT shop, category, sale_month, count(*) AS n_sales, sum(amount)::DECIMAL(28, 2) AS total
FROM dated_sales
GROUP BY CUBE (shop, category, sale_month)
HAVING count(*) > 0
