-- with: exact_sales
SELECT *, date_trunc('month', sale_date)::DATE AS sale_month
FROM exact_sales
WHERE sale_date IS NOT NULL
