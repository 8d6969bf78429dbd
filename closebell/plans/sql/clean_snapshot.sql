-- The newest snapshot's kept lines in rands, with unrounded indicators.
SELECT line_id, ticker, company_name, sector, trade_date,
       (open_cents::DECIMAL(30, 2) * 0.01)::DECIMAL(18, 4) AS open_rands,
       (high_cents::DECIMAL(30, 2) * 0.01)::DECIMAL(18, 4) AS high_rands,
       (low_cents::DECIMAL(30, 2) * 0.01)::DECIMAL(18, 4) AS low_rands,
       (close_cents::DECIMAL(30, 2) * 0.01)::DECIMAL(18, 4) AS close_rands,
       volume,
       100 * (units - previous) / nullif(previous, 0) AS daily_return_pct,
       sum_7 / (rows_7 * 10000) AS ma_7_day,
       sum_30 / (rows_30 * 10000) AS ma_30_day
FROM $clean_line_sums
WHERE file_id = (SELECT file_id FROM $newest_file)
