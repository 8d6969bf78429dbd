-- The company table after two runs, the second of which goes by the list after all notices.
WITH lists AS (
    SELECT 1 AS run_no, DATE '2025-01-31' AS run_date, ticker, company_name, sector FROM companies
    UNION ALL
    SELECT 2, DATE '2025-03-14', ticker, company_name, sector FROM $apply_company_notices
), newest AS (
    SELECT * FROM $finite_deliveries JOIN lists USING (ticker)
    WHERE trade_date BETWEEN run_date - INTERVAL 3 MONTH AND run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_no, ticker, trade_date ORDER BY fetched_at DESC, delivery_id DESC) = 1
), bars AS (
    SELECT *,
           [CASE WHEN abs(price) < 1e15 THEN price::VARCHAR::DECIMAL(30, 2) END
            FOR price IN [open_cents, high_cents, low_cents, close_cents]] AS prices,
           (prices[4] * 100)::HUGEINT AS units
    FROM newest
), cleaned AS (
    SELECT *, [round(price * 0.01, 2) FOR price IN prices] AS rands,
           round(((units - lag(units) OVER series) * 10000000 // nullif(lag(units) OVER series, 0))
                 ::DECIMAL(30, 0) * 0.00001, 4) AS change,
           round((sum(units) OVER short // count(*) OVER short)::DECIMAL(30, 0) * 0.0001, 2) AS ma_7,
           round((sum(units) OVER long // count(*) OVER long)::DECIMAL(30, 0) * 0.0001, 2) AS ma_30
    FROM bars
    WHERE list_count(prices) = 4 AND volume IS NOT NULL
    WINDOW series AS (PARTITION BY run_no, ticker ORDER BY trade_date),
           short AS (PARTITION BY run_no, ticker ORDER BY trade_date ROWS 6 PRECEDING),
           long AS (PARTITION BY run_no, ticker ORDER BY trade_date ROWS 29 PRECEDING)
)
SELECT ticker, company_name, sector, trade_date,
       rands[1]::DECIMAL(12, 2) AS open_rands, rands[2]::DECIMAL(12, 2) AS high_rands,
       rands[3]::DECIMAL(12, 2) AS low_rands, rands[4]::DECIMAL(12, 2) AS close_rands,
       volume, change::DECIMAL(8, 4) AS daily_return_pct,
       ma_7::DECIMAL(12, 2) AS ma_7_day, ma_30::DECIMAL(12, 2) AS ma_30_day, run_no
FROM cleaned
WHERE length(ticker) <= 20 AND length(company_name) <= 100 AND length(sector) <= 50
  AND greatest(list_max(rands), -list_min(rands), abs(ma_7), abs(ma_30)) < 10000000000
  AND coalesce(abs(change), 0) < 10000
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY run_no) = 1
