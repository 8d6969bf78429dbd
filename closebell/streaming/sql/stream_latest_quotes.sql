-- Each ticker's bar of its latest day, against the day before.
SELECT ticker, trade_date, delivery_id, close_cents, volume,
       lag(close_cents) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_close_cents,
       100 * (close_cents - previous_close_cents)::DOUBLE / nullif(previous_close_cents, 0)
           AS change_pct
FROM $newest_usable_bars
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
