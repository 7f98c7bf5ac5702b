-- with: feed_cents
SELECT * FROM feed_cents WHERE amount IS NOT NULL
