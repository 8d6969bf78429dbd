-- Closes scaled by the steps of all later dividends and splits.
WITH steps AS (
    SELECT *, lag(close_cents) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous,
           CASE WHEN dividends > 0 AND dividends < previous
                THEN 1 - dividends::DOUBLE / previous::DOUBLE ELSE 1 END
           / CASE WHEN stock_splits > 0 THEN stock_splits::DOUBLE ELSE 1 END AS step
    FROM daily_prices
)
SELECT ticker, trade_date,
       coalesce(product(step) OVER (
           PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
       ), 1) AS adjustment_factor,
       close_cents::DOUBLE / 100 * adjustment_factor AS adjusted_close_rands
FROM steps
