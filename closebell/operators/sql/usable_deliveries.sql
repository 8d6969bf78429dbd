-- Distinct deliveries with a volume and four storable prices, rounded as they are spelled.
SELECT DISTINCT * FROM (
    SELECT delivery_id, ticker, bar_time, fetched_at, trade_date,
           try_cast(open_cents::VARCHAR AS DECIMAL(12, 2)) AS open_cents,
           try_cast(high_cents::VARCHAR AS DECIMAL(12, 2)) AS high_cents,
           try_cast(low_cents::VARCHAR AS DECIMAL(12, 2)) AS low_cents,
           try_cast(close_cents::VARCHAR AS DECIMAL(12, 2)) AS close_cents,
           volume
    FROM $finite_deliveries
)
WHERE open_cents IS NOT NULL AND high_cents IS NOT NULL AND low_cents IS NOT NULL
  AND close_cents IS NOT NULL AND volume IS NOT NULL
