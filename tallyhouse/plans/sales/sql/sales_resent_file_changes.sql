-- with: feed_cents
WITH pairs AS (
    SELECT delivery_id,
           lag(delivery_id) OVER (PARTITION BY feed, file_name ORDER BY received_at, delivery_id)
               AS previous_id
    FROM (SELECT DISTINCT feed, file_name, received_at, delivery_id FROM shop_feed_lines)
), sizes AS (
    SELECT delivery_id, count(*) AS n, coalesce(sum(amount), 0) AS total
    FROM feed_cents
    GROUP BY delivery_id
), bags AS (
    SELECT delivery_id, line, count(*) AS n FROM shop_feed_lines GROUP BY delivery_id, line
), common AS (
    SELECT pairs.delivery_id, sum(least(newer.n, older.n)) AS n
    FROM pairs
    JOIN bags AS newer ON newer.delivery_id = pairs.delivery_id
    JOIN bags AS older ON older.delivery_id = pairs.previous_id AND older.line = newer.line
    GROUP BY pairs.delivery_id
)
SELECT pairs.delivery_id, pairs.previous_id,
       (newer.n - coalesce(common.n, 0))::BIGINT AS lines_added,
       (older.n - coalesce(common.n, 0))::BIGINT AS lines_removed,
       (newer.total - older.total)::DECIMAL(28, 2) AS amount_change
FROM pairs
JOIN sizes AS newer ON newer.delivery_id = pairs.delivery_id
JOIN sizes AS older ON older.delivery_id = pairs.previous_id
LEFT JOIN common ON common.delivery_id = pairs.delivery_id
