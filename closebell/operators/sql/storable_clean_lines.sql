-- The cleaned lines of every file, rounded, that the company table's limits let in.
SELECT * FROM (
    SELECT file_id, file_name, modified_at, line_id, ticker, company_name, sector, trade_date,
           round(open_cents::DECIMAL(30, 2) * 0.01, 2) AS open_rands,
           round(high_cents::DECIMAL(30, 2) * 0.01, 2) AS high_rands,
           round(low_cents::DECIMAL(30, 2) * 0.01, 2) AS low_rands,
           round(close_cents::DECIMAL(30, 2) * 0.01, 2) AS close_rands,
           volume,
           round(((units - previous) * 10000000 // nullif(previous, 0))
                 ::DECIMAL(30, 0) * 0.00001, 4) AS daily_return_pct,
           round((sum_7 // rows_7)::DECIMAL(30, 0) * 0.0001, 2) AS ma_7_day,
           round((sum_30 // rows_30)::DECIMAL(30, 0) * 0.0001, 2) AS ma_30_day
    FROM $clean_line_sums
)
WHERE length(ticker) <= 20 AND length(company_name) <= 100 AND length(sector) <= 50
  AND greatest(abs(open_rands), abs(high_rands), abs(low_rands), abs(close_rands),
               abs(ma_7_day), abs(ma_30_day)) < 10000000000
  AND coalesce(abs(daily_return_pct), 0) < 10000
