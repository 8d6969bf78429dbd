-- Each sector-day's volatility and companies over the 30 days up to it.
WITH company AS (SELECT * FROM $company_daily)
SELECT anchor.sector, anchor.trade_date, count(daily_return_pct) AS return_count,
       stddev_samp(daily_return_pct) AS return_volatility, count(DISTINCT ticker) AS asset_count
FROM (SELECT DISTINCT sector, trade_date FROM company) AS anchor
JOIN company ON company.sector = anchor.sector
            AND company.trade_date BETWEEN anchor.trade_date - 30 AND anchor.trade_date
GROUP BY anchor.sector, anchor.trade_date
