-- Holding the companies whose short average was above their long one, against holding all.
WITH positions AS (
    SELECT trade_date,
           CASE WHEN abs(daily_return_pct) <= 25 THEN daily_return_pct END AS change,
           coalesce(lag(ma_7_day > ma_30_day) OVER series, false) AS held,
           coalesce(lag(ma_7_day > ma_30_day, 2) OVER series, false) AS was_held
    FROM $company_daily
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
), sessions AS (
    SELECT trade_date, count(*) FILTER (held) AS held_count,
           count(*) FILTER (held AND NOT was_held) AS buy_count,
           count(*) FILTER (was_held AND NOT held) AS sell_count,
           coalesce(avg(change) FILTER (held), 0) AS strategy_return_pct,
           coalesce(avg(change), 0) AS benchmark_return_pct
    FROM positions GROUP BY trade_date
)
SELECT *, 100 * product(1 + strategy_return_pct / 100) OVER so_far AS strategy_level,
       100 * product(1 + benchmark_return_pct / 100) OVER so_far AS benchmark_level
FROM sessions
WINDOW so_far AS (ORDER BY trade_date)
