-- Every storable line of every snapshot. Any unique ids would do.
SELECT line_id, file_id, row_number() OVER () AS id, ticker, trade_date,
       open_cents::DECIMAL(12, 2) AS open_cents, high_cents::DECIMAL(12, 2) AS high_cents,
       low_cents::DECIMAL(12, 2) AS low_cents, close_cents::DECIMAL(12, 2) AS close_cents,
       volume, dividends::DECIMAL(10, 4) AS dividends, stock_splits::DECIMAL(10, 4) AS stock_splits
FROM $checked_lines
WHERE NOT is_bad
