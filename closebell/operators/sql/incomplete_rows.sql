-- The well-formed lines that lack a price or the volume.
SELECT line_id, file_id, ticker, trade_date,
       concat_ws(',', CASE WHEN open_cents IS NULL THEN 'open_cents' END,
                      CASE WHEN high_cents IS NULL THEN 'high_cents' END,
                      CASE WHEN low_cents IS NULL THEN 'low_cents' END,
                      CASE WHEN close_cents IS NULL THEN 'close_cents' END,
                      CASE WHEN volume IS NULL THEN 'volume' END) AS missing_fields
FROM $read_snapshots
WHERE NOT malformed AND missing_fields <> ''
