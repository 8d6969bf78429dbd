-- Each sector-day as the first of two refreshes that saw it computed it.
WITH seen AS (
    SELECT company.*, CASE WHEN ingested_at < TIMESTAMP '2025-02-15' THEN 1 ELSE 2 END AS run_no
    FROM $company_daily AS company JOIN daily_prices USING (ticker, trade_date)
    QUALIFY run_no = min(run_no) OVER (PARTITION BY sector, company.trade_date)
)
SELECT sector, trade_date,
       round(((sum(daily_return_pct) * 100000)::HUGEINT // nullif(count(daily_return_pct), 0))
             ::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(8, 4) AS avg_daily_return_pct,
       sum(volume)::BIGINT AS total_volume,
       count(*)::INTEGER AS company_count,
       run_no
FROM seen
GROUP BY sector, trade_date, run_no
