-- The ticker-days that the feed delivers more than once.
SELECT ticker, trade_date, count(*) AS row_count, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT close_cents) AS close_versions,
       min(close_cents) AS low_close, max(close_cents) AS high_close,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM $finite_deliveries
GROUP BY ticker, trade_date
HAVING count(*) > 1
