-- The company table's rows, computed over all raw history.
SELECT ticker, company_name, sector, trade_date,
       round(open_cents * 0.01, 2)::DECIMAL(12, 2) AS open_rands,
       round(high_cents * 0.01, 2)::DECIMAL(12, 2) AS high_rands,
       round(low_cents * 0.01, 2)::DECIMAL(12, 2) AS low_rands,
       round(close_cents * 0.01, 2)::DECIMAL(12, 2) AS close_rands,
       volume,
       try_cast(bar.daily_return_pct AS DECIMAL(8, 4)) AS daily_return_pct,
       ma_7_day, ma_30_day
FROM $price_indicators AS bar JOIN companies USING (ticker)
WHERE length(ticker) <= 20 AND length(company_name) <= 100 AND length(sector) <= 50
  AND coalesce(abs(bar.daily_return_pct), 0) < 10000
