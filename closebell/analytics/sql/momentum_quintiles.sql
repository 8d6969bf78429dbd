-- Each month's mean return by fifths of the tickers, ordered by the month before.
WITH closes AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
           (arg_max(close_cents, trade_date)::DECIMAL(30, 2) * 100)::HUGEINT AS units
    FROM daily_prices
    WHERE close_cents > 0
    GROUP BY ticker, month_start
), changes AS (
    SELECT this.ticker, this.month_start,
           round(((this.units - prev.units) * 10000000 // prev.units)::DECIMAL(30, 0) * 0.00001, 4)
               AS change
    FROM closes AS this JOIN closes AS prev
        ON prev.ticker = this.ticker AND prev.month_start = this.month_start - INTERVAL 1 MONTH
), grouped AS (
    SELECT this.month_start, prev.change AS earlier, this.change AS later,
           5 * (row_number() OVER (
                    PARTITION BY this.month_start ORDER BY prev.change, this.ticker) - 1)
           // count(*) OVER (PARTITION BY this.month_start) + 1 AS quintile
    FROM changes AS this JOIN changes AS prev
        ON prev.ticker = this.ticker AND prev.month_start = this.month_start - INTERVAL 1 MONTH
)
SELECT month_start, quintile::INTEGER AS quintile, count(*) AS ticker_count,
       round(((sum(earlier) * 100000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.00001, 4)
           ::DECIMAL(20, 4) AS prior_return_pct,
       round(((sum(later) * 100000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.00001, 4)
           ::DECIMAL(20, 4) AS month_return_pct
FROM grouped
GROUP BY month_start, quintile
