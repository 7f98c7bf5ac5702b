-- with: feed_fields
SELECT delivery_id, line_no, date_text, shop, category, amount_text,
       CASE WHEN shop IS NULL THEN 'BAD_LINE' ELSE 'ACCEPTED' END AS status
FROM feed_fields
