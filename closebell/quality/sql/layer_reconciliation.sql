-- Where the clean snapshot and the raw table disagree, on the dates that both cover.
WITH clean AS (
    SELECT * FROM $clean_snapshot
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_id) = 1
)
SELECT ticker, trade_date,
       CASE WHEN line_id IS NULL THEN 'raw_only'
            WHEN id IS NULL THEN 'clean_only'
            WHEN stored.volume <> clean.volume OR open_cents * 0.01 <> open_rands
              OR high_cents * 0.01 <> high_rands OR low_cents * 0.01 <> low_rands
              OR close_cents * 0.01 <> close_rands THEN 'differs' END AS status,
       close_cents AS raw_close_cents, close_rands AS clean_close_rands,
       stored.volume AS raw_volume, clean.volume AS clean_volume
FROM daily_prices AS stored FULL JOIN clean USING (ticker, trade_date)
WHERE status IS NOT NULL
  AND trade_date BETWEEN (SELECT min(trade_date) FROM clean) AND (SELECT max(trade_date) FROM clean)
  AND trade_date BETWEEN (SELECT min(trade_date) FROM daily_prices)
                     AND (SELECT max(trade_date) FROM daily_prices)
