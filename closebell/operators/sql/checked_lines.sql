-- Typed snapshot lines with their file, their company, and why cleaning or loading drops them.
SELECT line.*, file_name, modified_at, company_name, sector,
       line.ticker IS NULL OR trade_date IS NULL AS null_key,
       open_cents IS NULL OR high_cents IS NULL OR low_cents IS NULL OR close_cents IS NULL
           OR volume IS NULL AS null_value,
       coalesce(length(line.ticker) > 20, false) AS long_ticker,
       coalesce(greatest(abs(open_cents), abs(high_cents), abs(low_cents), abs(close_cents))
                    >= 10000000000
                OR greatest(abs(dividends), abs(stock_splits)) >= 1000000, false) AS overflow,
       null_key OR null_value OR long_ticker OR overflow AS is_bad,
       CASE WHEN malformed THEN 'malformed'
            WHEN company_name IS NULL OR sector IS NULL THEN 'unmapped'
            WHEN null_value THEN 'incomplete'
            WHEN trade_date IS NULL THEN 'bad_date' END AS reason
FROM $read_snapshots AS line
JOIN snapshot_files USING (file_id)
LEFT JOIN companies ON companies.ticker = line.ticker
