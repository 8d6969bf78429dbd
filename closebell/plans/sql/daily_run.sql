-- The sector table after the run date's snapshot is cleaned and loaded into empty tables.
-- A snapshot's prices have at most 15 digits, so larger ones are read back as missing.
WITH bars AS (
    SELECT ticker, trade_date, volume, company_name, sector,
           [CASE WHEN abs(price) < 1e15 THEN price::VARCHAR::DECIMAL(30, 2) END
            FOR price IN [open_cents, high_cents, low_cents, close_cents]] AS prices,
           (prices[4] * 100)::HUGEINT AS units
    FROM $ingest_prices JOIN companies USING (ticker)
), company_rows AS (
    SELECT *,
           round(((units - lag(units) OVER series) * 10000000 // nullif(lag(units) OVER series, 0))
                 ::DECIMAL(30, 0) * 0.00001, 4) AS daily_return_pct,
           greatest(
               round(greatest(list_max(prices), -list_min(prices)) * 0.01, 2),
               round(abs(sum(units) OVER short // count(*) OVER short)::DECIMAL(30, 0) * 0.0001, 2),
               round(abs(sum(units) OVER long // count(*) OVER long)::DECIMAL(30, 0) * 0.0001, 2)
           ) AS largest_rands
    FROM bars
    WHERE list_count(prices) = 4 AND volume IS NOT NULL
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date),
           short AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING),
           long AS (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING)
)
SELECT sector, trade_date,
       round(((sum(daily_return_pct) * 100000)::HUGEINT // nullif(count(daily_return_pct), 0))
             ::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(8, 4) AS avg_daily_return_pct,
       sum(volume)::BIGINT AS total_volume,
       count(*)::INTEGER AS company_count
FROM company_rows
WHERE length(ticker) <= 20 AND length(company_name) <= 100 AND length(sector) <= 50
  AND largest_rands < 10000000000 AND coalesce(abs(daily_return_pct), 0) < 10000
GROUP BY sector, trade_date
