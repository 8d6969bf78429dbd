-- Indicators along chains of renamings, walked back from each chain's last ticker.
WITH RECURSIVE lives AS (
    SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM daily_prices GROUP BY ticker
), renamings AS (
    SELECT notice.ticker, successor_ticker
    FROM $notices_in_force AS notice
    JOIN lives AS former ON former.ticker = notice.ticker
    JOIN lives AS later ON later.ticker = successor_ticker
    WHERE is_last AND notice_kind = 'drop' AND later.first_date > former.last_date
    QUALIFY row_number() OVER (
        PARTITION BY successor_ticker ORDER BY former.last_date DESC, notice.ticker) = 1
), chains(series_ticker, ticker) AS (
    SELECT ticker, ticker FROM lives WHERE ticker NOT IN (SELECT ticker FROM renamings)
    UNION ALL
    SELECT series_ticker, renamings.ticker
    FROM chains JOIN renamings ON successor_ticker = chains.ticker
)
SELECT series_ticker, ticker, trade_date, (close_cents * 0.01)::DECIMAL(14, 4) AS close_rands,
       100 * (close_cents - lag(close_cents) OVER series)::DOUBLE
           / nullif(lag(close_cents) OVER series, 0) AS daily_return_pct,
       avg(close_cents) OVER (series ROWS 6 PRECEDING) / 100 AS ma_7_day,
       avg(close_cents) OVER (series ROWS 29 PRECEDING) / 100 AS ma_30_day
FROM daily_prices JOIN chains USING (ticker)
WINDOW series AS (PARTITION BY series_ticker ORDER BY trade_date)
