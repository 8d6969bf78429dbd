-- The rows that the direction model scores, with their outcome.
SELECT ticker, trade_date, close_cents > lag(close_cents) OVER series AS went_up
FROM daily_prices
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY row_number() OVER series > 30 AND trade_date >= DATE '2025-01-01'
