-- Each sector's returns compounded from 100.
SELECT *, max(index_level) OVER (PARTITION BY sector ORDER BY trade_date) AS peak_level
FROM (
    SELECT sector, trade_date, avg_daily_return_pct,
           100 * product(CASE WHEN avg_daily_return_pct > -100
                              THEN 1 + avg_daily_return_pct::DOUBLE / 100 ELSE 1 END)
               OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
    FROM $sector_daily
)
