-- Stretches of five or more rows with one close.
WITH runs AS (
    SELECT *, max(trade_date) OVER (PARTITION BY ticker) AS last_date,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
           - row_number() OVER (PARTITION BY ticker, close_cents ORDER BY trade_date) AS run_no
    FROM daily_prices
)
SELECT ticker, min(trade_date) AS run_start, max(trade_date) AS run_end, count(*) AS row_count,
       close_cents, sum(volume)::BIGINT AS total_volume,
       max(trade_date) = max(last_date) AS is_current
FROM runs
GROUP BY ticker, close_cents, run_no
HAVING count(*) >= 5
