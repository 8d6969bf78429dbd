-- The delivered and the downloaded bars as one long table.
SELECT * EXCLUDE (delivery_id, bar_time, fetched_at), delivery_id FROM $finite_deliveries
UNION ALL BY NAME
SELECT * FROM $wide_to_long
