-- The raw table after every faultless snapshot is loaded. Any unique new ids would do.
WITH accepted AS (
    SELECT * FROM $checked_lines QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_id)
), stored AS (
    SELECT * FROM (SELECT * FROM daily_prices UNION ALL BY NAME SELECT * FROM accepted)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY modified_at NULLS FIRST, file_name, line_id) = 1
)
SELECT coalesce(id, coalesce(max(id) OVER (), 0) + row_number() OVER ()) AS id, ticker, trade_date,
       open_cents::DECIMAL(12, 2) AS open_cents, high_cents::DECIMAL(12, 2) AS high_cents,
       low_cents::DECIMAL(12, 2) AS low_cents, close_cents::DECIMAL(12, 2) AS close_cents,
       volume, dividends::DECIMAL(10, 4) AS dividends,
       stock_splits::DECIMAL(10, 4) AS stock_splits, file_id
FROM stored
