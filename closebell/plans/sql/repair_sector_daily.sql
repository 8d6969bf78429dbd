-- The sector-days on which the refreshed table differs from a rebuilt one.
SELECT sector, trade_date,
       stale.avg_daily_return_pct AS old_avg_return_pct,
       fresh.avg_daily_return_pct AS new_avg_return_pct,
       stale.total_volume AS old_total_volume, fresh.total_volume AS new_total_volume,
       stale.company_count AS old_company_count, fresh.company_count AS new_company_count
FROM $refresh_sector_daily AS stale JOIN $sector_daily AS fresh USING (sector, trade_date)
WHERE old_avg_return_pct IS DISTINCT FROM new_avg_return_pct
   OR old_total_volume <> new_total_volume OR old_company_count <> new_company_count
