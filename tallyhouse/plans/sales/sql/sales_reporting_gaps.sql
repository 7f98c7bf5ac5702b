-- with: dated_sales
SELECT shop, sale_date + 1 AS first_day, next_date - 1 AS last_day,
       (next_date - sale_date - 1)::INTEGER AS missing_days
FROM (
    SELECT *, lead(sale_date) OVER (PARTITION BY shop ORDER BY sale_date) AS next_date
    FROM dated_sales
)
WHERE missing_days >= 3
