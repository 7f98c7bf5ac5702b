-- with: feed_doubles
SELECT delivery_id, line_no, amount, status FROM feed_doubles
