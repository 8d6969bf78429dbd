-- The tracked tickers' newest deliveries of the three months up to the run date.
SELECT * EXCLUDE (delivery_id, bar_time, fetched_at)
FROM $finite_deliveries
WHERE ticker IN (SELECT ticker FROM companies)
  AND trade_date BETWEEN DATE '2025-03-13' - INTERVAL 3 MONTH AND DATE '2025-03-13'
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, delivery_id DESC) = 1
