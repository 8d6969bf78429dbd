-- Weekly, monthly and quarterly bars.
SELECT period_kind, ticker, date_trunc(period_kind, trade_date)::DATE AS period_start,
       arg_min(open_cents, trade_date) AS open_cents, max(high_cents) AS high_cents,
       min(low_cents) AS low_cents, arg_max(close_cents, trade_date) AS close_cents,
       sum(volume)::BIGINT AS volume, sum(coalesce(dividends, 0))::DECIMAL(20, 4) AS dividends,
       count(*) AS trading_days
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period_kind FROM daily_prices)
GROUP BY period_kind, ticker, period_start
