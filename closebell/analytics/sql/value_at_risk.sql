-- The worst twentieth of each company's returns.
WITH tails AS (
    SELECT ticker, sector, count(*) AS return_count,
           list(daily_return_pct ORDER BY daily_return_pct)[1:(count(*) + 19) // 20] AS tail
    FROM $company_daily
    WHERE daily_return_pct IS NOT NULL
    GROUP BY ticker, sector
    HAVING count(*) >= 20
)
SELECT ticker, sector, return_count, tail[-1] AS var_95_pct,
       round(((list_sum(tail) * 100000)::HUGEINT // len(tail))::DECIMAL(30, 0) * 0.00001, 4)
           ::DECIMAL(8, 4) AS shortfall_pct,
       tail[1] AS worst_return_pct
FROM tails
