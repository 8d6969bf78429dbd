-- The rows that the volume forecast scores, with their outcome and the mean that it has to beat.
SELECT ticker, trade_date, ln(volume) AS log_volume,
       avg(ln(volume)) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS baseline
FROM daily_prices
WHERE volume > 0
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY row_number() OVER series > 30 AND trade_date >= DATE '2025-01-01'
