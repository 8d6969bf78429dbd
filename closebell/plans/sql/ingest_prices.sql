-- The raw snapshot: recent bars of the tracked tickers that have any close.
SELECT * FROM $price_history_scan
QUALIFY count(close_cents) OVER (PARTITION BY ticker) > 0
