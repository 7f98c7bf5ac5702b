-- with: exact_sales
SELECT shop, category, count(*) AS n_sales, sum(amount)::DECIMAL(28, 2) AS total
FROM exact_sales
WHERE delivery_id IN (
    SELECT last(delivery_id ORDER BY received_at, delivery_id)
    FROM shop_feed_lines
    GROUP BY feed, file_name
)
GROUP BY shop, category
