-- Each ticker's range and dividends over the 52 weeks up to the table's latest date.
SELECT ticker, max(trade_date) AS last_date, arg_max(close_cents, trade_date) AS last_close_cents,
       max(close_cents) AS high_close_cents,
       first(trade_date ORDER BY close_cents DESC, trade_date DESC) AS high_date,
       min(close_cents) AS low_close_cents,
       first(trade_date ORDER BY close_cents, trade_date DESC) AS low_date,
       coalesce(sum(dividends) FILTER (dividends > 0), 0)::DECIMAL(20, 4) AS dividend_cents,
       100 * dividend_cents::DOUBLE / last_close_cents AS yield_pct
FROM daily_prices
WHERE close_cents > 0 AND trade_date + 364 >= (SELECT max(trade_date) FROM daily_prices)
GROUP BY ticker
