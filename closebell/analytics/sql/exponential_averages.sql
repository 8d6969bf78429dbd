-- The exponential averages, advanced one row at a time.
WITH RECURSIVE closes AS (
    SELECT ticker, trade_date, close_cents::DOUBLE / 100 AS rands,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS row_no
    FROM daily_prices
), smoothed(ticker, trade_date, row_no, ema_12, ema_26, signal_9) AS (
    SELECT ticker, trade_date, row_no, rands, rands, 0::DOUBLE FROM closes WHERE row_no = 1
    UNION ALL
    SELECT closes.ticker, closes.trade_date, closes.row_no,
           ema_12 + 2 / 13 * (rands - ema_12) AS fast,
           ema_26 + 2 / 27 * (rands - ema_26) AS slow,
           signal_9 + 2 / 10 * (fast - slow - signal_9)
    FROM smoothed
    JOIN closes ON closes.ticker = smoothed.ticker AND closes.row_no = smoothed.row_no + 1
)
SELECT * EXCLUDE (row_no) FROM smoothed
