-- Every raw row with its return and averages. Quotients are cut one place further, then rounded.
SELECT ticker, trade_date, open_cents, high_cents, low_cents, close_cents, volume,
       round(((units - lag(units) OVER series) * 10000000 // nullif(lag(units) OVER series, 0))
             ::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(20, 4) AS daily_return_pct,
       round((sum(units) OVER short // count(*) OVER short)::DECIMAL(30, 0) * 0.0001, 2)
           ::DECIMAL(12, 2) AS ma_7_day,
       round((sum(units) OVER long // count(*) OVER long)::DECIMAL(30, 0) * 0.0001, 2)
           ::DECIMAL(12, 2) AS ma_30_day
FROM (SELECT *, (close_cents::DECIMAL(30, 2) * 100)::HUGEINT AS units FROM daily_prices)
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date),
       short AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING),
       long AS (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING)
