-- Each ticker-day's first storable line, over all snapshots in the order they arrived.
SELECT ticker, trade_date,
       open_cents::DECIMAL(12, 2) AS open_cents, high_cents::DECIMAL(12, 2) AS high_cents,
       low_cents::DECIMAL(12, 2) AS low_cents, close_cents::DECIMAL(12, 2) AS close_cents,
       volume, dividends::DECIMAL(10, 4) AS dividends,
       stock_splits::DECIMAL(10, 4) AS stock_splits, file_id, line_id
FROM $checked_lines
WHERE NOT is_bad
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY modified_at, file_name, line_id) = 1
