-- Mean returns on and after rows with and without a volume spike.
WITH numbered AS (
    SELECT *, row_number() OVER series AS row_no,
           sum(volume) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS earlier_total
    FROM $company_daily
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
), pairs AS (
    SELECT tested.sector, tested.volume::HUGEINT * 30 >= 3 * tested.earlier_total AS is_spike,
           (later.row_no - tested.row_no)::INTEGER AS rows_after, later.daily_return_pct AS change
    FROM numbered AS tested JOIN numbered AS later
        ON later.ticker = tested.ticker AND later.row_no BETWEEN tested.row_no AND tested.row_no + 5
    WHERE tested.row_no > 30 AND tested.earlier_total > 0 AND later.daily_return_pct IS NOT NULL
)
SELECT sector, is_spike, rows_after, count(*) AS pair_count,
       round(((sum(change) * 100000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.00001, 4)
           ::DECIMAL(8, 4) AS mean_return_pct,
       round(((sum(abs(change)) * 100000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.00001, 4)
           ::DECIMAL(8, 4) AS mean_abs_return_pct
FROM pairs
GROUP BY sector, is_spike, rows_after
