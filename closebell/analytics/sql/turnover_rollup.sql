-- The value traded by sector and month, with subtotals and a grand total.
SELECT ['sector_month', 'sector', 'month', 'all'][grouping(sector, month_start) + 1] AS level_name,
       sector, month_start, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
       sum(volume)::BIGINT AS total_volume,
       (sum(close_cents::DECIMAL(19, 2) * volume) * 0.01)::DECIMAL(38, 4) AS turnover_rands
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM daily_prices)
LEFT JOIN companies USING (ticker)
GROUP BY CUBE (sector, month_start)
HAVING count(*) > 0
