-- The rows on which the short average has changed sides with the long one.
WITH sided AS (
    SELECT ticker, trade_date,
           CASE WHEN ma_7_day > ma_30_day THEN 'up' WHEN ma_7_day < ma_30_day THEN 'down' END
               AS direction,
           close_rands, ma_7_day, ma_30_day,
           100 * (lead(close_rands, 10) OVER (PARTITION BY ticker ORDER BY trade_date)
                  - close_rands)::DOUBLE / nullif(close_rands, 0) AS next_10_return_pct
    FROM $company_daily
)
SELECT * FROM sided
WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY trade_date)
