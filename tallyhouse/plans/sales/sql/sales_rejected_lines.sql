-- with: feed_doubles
SELECT delivery_id, line_no, feed, line, status AS reason
FROM feed_doubles
WHERE status <> 'ACCEPTED'
