-- How many days each trading day's rows took to be ingested.
SELECT trade_date, count(*) AS row_count, count(*) - count(lag_days) AS unknown_rows,
       count(*) FILTER (lag_days <= 0) AS on_time_rows,
       count(*) FILTER (lag_days > 0) AS late_rows,
       list(lag_days ORDER BY lag_days)[(count(lag_days) + 1) // 2] AS median_lag_days,
       list(lag_days ORDER BY lag_days)[(99 * count(lag_days) + 99) // 100] AS p99_lag_days,
       max(lag_days) AS max_lag_days
FROM (SELECT trade_date, (ingested_at::DATE - trade_date)::INTEGER AS lag_days FROM daily_prices)
GROUP BY trade_date
