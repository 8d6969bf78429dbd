-- How a rebuild over all raw rows differs from one over the rows ingested before the cutoff.
WITH earlier AS (
    WITH on_time AS (SELECT * FROM daily_prices WHERE ingested_at < TIMESTAMP '2025-02-15')
    SELECT * FROM (WITH daily_prices AS (SELECT * FROM on_time) SELECT * FROM $company_daily)
)
SELECT ticker, trade_date,
       CASE WHEN earlier.volume IS NULL THEN 'inserted'
            WHEN later.volume IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind,
       later.daily_return_pct, later.ma_7_day, later.ma_30_day
FROM earlier FULL JOIN $company_daily AS later USING (ticker, trade_date)
WHERE earlier.daily_return_pct IS DISTINCT FROM later.daily_return_pct
   OR earlier.ma_7_day IS DISTINCT FROM later.ma_7_day
   OR earlier.ma_30_day IS DISTINCT FROM later.ma_30_day
