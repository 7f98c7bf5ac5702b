-- with: dated_sales
WITH deliveries AS (
    SELECT DISTINCT feed, file_name, received_at, delivery_id FROM shop_feed_lines
), counting AS (
    SELECT feed, file_name, sale_month,
           last(delivery_id ORDER BY received_at, delivery_id)
               FILTER (received_at < sale_month + INTERVAL 1 MONTH + INTERVAL 7 DAYS) AS closed_id,
           last(delivery_id ORDER BY received_at, delivery_id) AS current_id
    FROM (SELECT DISTINCT feed, file_name, sale_month FROM dated_sales)
    JOIN deliveries USING (feed, file_name)
    GROUP BY feed, file_name, sale_month
)
SELECT shop, sale_month,
       sum(if(delivery_id = closed_id, amount, 0))::DECIMAL(28, 2) AS closed_total,
       sum(if(delivery_id = current_id, amount, 0))::DECIMAL(28, 2) AS current_total
FROM dated_sales JOIN counting USING (feed, file_name, sale_month)
GROUP BY shop, sale_month
HAVING closed_total <> current_total
