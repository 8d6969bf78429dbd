-- Returns more than four standard deviations from the 30 before them.
WITH scored AS (
    SELECT ticker, trade_date, daily_return_pct,
           (daily_return_pct - avg(daily_return_pct) OVER history)
           / nullif(stddev_samp(daily_return_pct) OVER history, 0) AS z_score
    FROM $company_daily
    WHERE daily_return_pct IS NOT NULL
    WINDOW history AS (
        PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER history = 30
        AND min(daily_return_pct) OVER history < max(daily_return_pct) OVER history
)
SELECT scored.*,
       CASE WHEN stock_splits > 0 THEN 'split'
            WHEN dividends > 0 THEN 'dividend'
            ELSE 'unexplained' END AS cause
FROM scored JOIN daily_prices USING (ticker, trade_date)
WHERE abs(z_score) > 4
