-- with: feed_doubles
SELECT shop, category, sum(amount) AS total
FROM feed_doubles
WHERE status = 'ACCEPTED'
GROUP BY shop, category
