-- Both layers after the newest snapshot is loaded on top of the raw history.
WITH raw_rows AS (
    SELECT * FROM (
        SELECT * FROM daily_prices
        UNION ALL BY NAME
        SELECT * FROM $checked_lines
        WHERE NOT is_bad AND file_id = (SELECT file_id FROM $newest_file)
    )
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_id NULLS FIRST) = 1
), company_rows AS (
    SELECT * FROM $storable_clean_lines
    WHERE file_id = (SELECT file_id FROM $newest_file)
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_id) = 1
)
SELECT 'raw' AS layer, ticker, trade_date,
       open_cents::DECIMAL(12, 2) AS open_price, high_cents::DECIMAL(12, 2) AS high_price,
       low_cents::DECIMAL(12, 2) AS low_price, close_cents::DECIMAL(12, 2) AS close_price,
       volume, dividends::DECIMAL(10, 4) AS dividends, stock_splits::DECIMAL(10, 4) AS stock_splits
FROM raw_rows
UNION ALL BY NAME
SELECT 'analytics' AS layer, ticker, trade_date,
       open_rands::DECIMAL(12, 2) AS open_price, high_rands::DECIMAL(12, 2) AS high_price,
       low_rands::DECIMAL(12, 2) AS low_price, close_rands::DECIMAL(12, 2) AS close_price,
       volume, company_name, sector, daily_return_pct::DECIMAL(8, 4) AS daily_return_pct,
       ma_7_day::DECIMAL(12, 2) AS ma_7_day, ma_30_day::DECIMAL(12, 2) AS ma_30_day
FROM company_rows
