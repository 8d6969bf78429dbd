-- Every day's five best and five worst returns, with ties.
SELECT trade_date, movement_type,
       rank() OVER (
           PARTITION BY trade_date, movement_type
           ORDER BY CASE movement_type WHEN 'TOP' THEN -daily_return_pct ELSE daily_return_pct END
       ) AS movement_rank,
       ticker, sector, daily_return_pct
FROM (SELECT *, unnest(['TOP', 'BOTTOM']) AS movement_type FROM $company_daily)
WHERE daily_return_pct IS NOT NULL
QUALIFY movement_rank <= 5
