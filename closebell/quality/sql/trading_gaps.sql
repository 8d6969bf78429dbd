-- Each ticker's runs of sessions without a row, after its first row.
WITH sessions AS (SELECT DISTINCT trade_date FROM daily_prices), expected AS (
    SELECT ticker, trade_date
    FROM (SELECT ticker, min(trade_date) AS first_date FROM daily_prices GROUP BY ticker)
    JOIN sessions ON trade_date >= first_date
), missing AS (
    SELECT ticker, trade_date, count(id) OVER (PARTITION BY ticker ORDER BY trade_date) AS run_no
    FROM expected LEFT JOIN daily_prices USING (ticker, trade_date)
    QUALIFY id IS NULL
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
       count(*) AS missing_sessions,
       max(trade_date) = (SELECT max(trade_date) FROM sessions) AS is_open
FROM missing
GROUP BY ticker, run_no
