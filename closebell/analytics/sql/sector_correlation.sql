-- The correlation of each two sectors' daily returns per quarter.
WITH days AS (
    SELECT sector, trade_date, avg_daily_return_pct AS change
    FROM $sector_daily
    WHERE avg_daily_return_pct IS NOT NULL
)
SELECT date_trunc('quarter', a.trade_date)::DATE AS quarter_start,
       a.sector AS sector_a, b.sector AS sector_b, count(*) AS shared_days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM days AS a JOIN days AS b ON a.trade_date = b.trade_date AND a.sector < b.sector
GROUP BY quarter_start, sector_a, sector_b
HAVING count(*) >= 20
