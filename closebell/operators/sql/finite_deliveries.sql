-- The feed with its trading day, and with NaN and infinite values as null.
SELECT delivery_id, ticker, bar_time, fetched_at, bar_time::DATE AS trade_date,
       CASE WHEN isfinite(open_cents) THEN open_cents END AS open_cents,
       CASE WHEN isfinite(high_cents) THEN high_cents END AS high_cents,
       CASE WHEN isfinite(low_cents) THEN low_cents END AS low_cents,
       CASE WHEN isfinite(close_cents) THEN close_cents END AS close_cents,
       volume,
       CASE WHEN isfinite(dividends) THEN dividends END AS dividends,
       CASE WHEN isfinite(stock_splits) THEN stock_splits END AS stock_splits
FROM price_feed
