-- Sectors ranked by the mean of their companies' week-over-week returns.
WITH closes AS (
    SELECT ticker, sector, date_trunc('week', trade_date)::DATE AS week_start,
           (arg_max(close_cents, trade_date)::DECIMAL(30, 2) * 100)::HUGEINT AS units
    FROM daily_prices JOIN companies USING (ticker)
    WHERE close_cents > 0 AND sector IS NOT NULL
    GROUP BY ticker, sector, week_start
), changes AS (
    SELECT this.sector, this.week_start,
           round(((this.units - prev.units) * 10000000 // prev.units)::DECIMAL(30, 0) * 0.00001, 4)
               AS change
    FROM closes AS this
    JOIN closes AS prev ON prev.ticker = this.ticker AND prev.week_start = this.week_start - 7
)
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY avg_return_pct DESC) AS week_rank
FROM (
    SELECT sector, week_start, count(*) AS company_count,
           round(((sum(change) * 100000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.00001, 4)
               ::DECIMAL(20, 4) AS avg_return_pct
    FROM changes
    GROUP BY sector, week_start
)
