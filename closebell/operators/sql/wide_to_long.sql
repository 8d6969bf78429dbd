-- One row per row and ticker column of the wide downloads.
SELECT download_id, replace(upper(ticker_column), '_', '.') AS ticker,
       bar_time::DATE AS trade_date,
       CASE WHEN isfinite(bar.open_cents) THEN bar.open_cents END AS open_cents,
       CASE WHEN isfinite(bar.high_cents) THEN bar.high_cents END AS high_cents,
       CASE WHEN isfinite(bar.low_cents) THEN bar.low_cents END AS low_cents,
       CASE WHEN isfinite(bar.close_cents) THEN bar.close_cents END AS close_cents,
       bar.volume AS volume,
       CASE WHEN isfinite(bar.dividends) THEN bar.dividends END AS dividends,
       CASE WHEN isfinite(bar.stock_splits) THEN bar.stock_splits END AS stock_splits
FROM price_panels UNPIVOT INCLUDE NULLS (
    bar FOR ticker_column IN (COLUMNS(* EXCLUDE (download_id, fetched_at, bar_time))))
