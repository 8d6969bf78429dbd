-- Each ticker-day's first storable clean line, over all snapshots in the order they arrived.
SELECT ticker, company_name, sector, trade_date,
       open_rands::DECIMAL(12, 2) AS open_rands, high_rands::DECIMAL(12, 2) AS high_rands,
       low_rands::DECIMAL(12, 2) AS low_rands, close_rands::DECIMAL(12, 2) AS close_rands,
       volume, daily_return_pct::DECIMAL(8, 4) AS daily_return_pct,
       ma_7_day::DECIMAL(12, 2) AS ma_7_day, ma_30_day::DECIMAL(12, 2) AS ma_30_day, file_id
FROM $storable_clean_lines
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY modified_at, file_name, line_id) = 1
