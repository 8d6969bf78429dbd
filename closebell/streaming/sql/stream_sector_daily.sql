-- The live bars rolled up by sector and day.
SELECT sector, trade_date,
       round(((sum(daily_return_pct) * 100000)::HUGEINT // nullif(count(daily_return_pct), 0))
             ::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(20, 4) AS avg_daily_return_pct,
       sum(volume)::BIGINT AS total_volume,
       count(*)::INTEGER AS company_count
FROM $stream_indicators JOIN companies USING (ticker)
GROUP BY sector, trade_date
