-- with: dated_sales
WITH months AS (
    SELECT shop, category, sale_month, sum(amount)::DECIMAL(28, 2) AS total
    FROM dated_sales
    GROUP BY shop, category, sale_month
)
SELECT this.*, earlier.total AS previous_total,
       (this.total - earlier.total)::DOUBLE / nullif(abs(earlier.total), 0)::DOUBLE AS growth
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.shop = this.shop AND earlier.category = this.category
    AND earlier.sale_month + INTERVAL 1 MONTH = this.sale_month
