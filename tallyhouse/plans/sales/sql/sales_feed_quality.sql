-- with: feed_cents
SELECT feed,
       count(DISTINCT delivery_id) AS deliveries,
       deliveries - count(DISTINCT file_name) AS resent,
       count(*) AS n_lines,
       count(*) FILTER (amount IS NULL OR sale_date IS NULL) AS unusable,
       count(*) FILTER (amount IS NOT NULL AND received_at::DATE - sale_date > 14) AS late,
       unusable / n_lines AS unusable_share
FROM feed_cents
GROUP BY feed
