-- The raw rows whose move from a positive close to a positive close is at most a quarter.
SELECT ticker, trade_date, close_cents, volume,
       (close_cents * 100)::DOUBLE / (previous * 100)::DOUBLE - 1 AS day_return
FROM (
    SELECT *, lag(close_cents) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous
    FROM daily_prices
)
WHERE close_cents > 0 AND previous > 0 AND abs(close_cents - previous) <= previous * 0.25
