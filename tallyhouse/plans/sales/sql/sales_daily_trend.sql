-- with: dated_sales
SELECT shop, sale_date, total::DECIMAL(28, 2) AS total,
       sum(total) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(28, 2) AS week_total,
       sum(total) OVER (by_day RANGE UNBOUNDED PRECEDING)::DECIMAL(28, 2) AS running_total
FROM (SELECT shop, sale_date, sum(amount) AS total FROM dated_sales GROUP BY shop, sale_date)
WINDOW by_day AS (PARTITION BY shop ORDER BY sale_date)
