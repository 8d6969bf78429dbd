-- The closing bars whose close or volume differs from the delivery just before.
SELECT delivery_id, ticker, trade_date, fetched_at,
       lag(close_cents) OVER versions AS old_close_cents, close_cents AS new_close_cents,
       lag(volume) OVER versions AS old_volume, volume AS new_volume
FROM $usable_deliveries
WHERE bar_time = trade_date::TIMESTAMP
WINDOW versions AS (PARTITION BY ticker, trade_date ORDER BY fetched_at, delivery_id)
QUALIFY old_close_cents <> new_close_cents OR old_volume <> new_volume
