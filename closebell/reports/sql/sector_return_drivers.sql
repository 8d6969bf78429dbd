-- Each company's part of its sector's mean daily return over the last week.
WITH shares AS (
    SELECT *, daily_return_pct::DOUBLE
              / count(*) OVER (PARTITION BY sector, trade_date)
              / count(DISTINCT trade_date) OVER (PARTITION BY sector) AS share
    FROM (SELECT * FROM $company_daily QUALIFY max(trade_date) OVER () - trade_date <= 7)
    WHERE daily_return_pct IS NOT NULL
)
SELECT ticker, company_name, sector, count(*) AS return_days, sum(share) AS contribution_pct
FROM shares
GROUP BY ticker, company_name, sector
