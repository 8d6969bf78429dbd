-- The newest usable delivery of each ticker and day.
SELECT * FROM $usable_deliveries
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, delivery_id DESC) = 1
