-- The bars that differ between the two newest snapshots.
WITH bars AS (
    SELECT *,
           (open_cents, high_cents, low_cents, close_cents, volume, dividends, stock_splits) AS bar
    FROM $read_snapshots
    JOIN (
        SELECT file_id, row_number() OVER (ORDER BY modified_at DESC, file_name DESC) AS age
        FROM snapshot_files
        WHERE ends_with(file_name, '.csv')
    ) USING (file_id)
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, ticker, trade_date ORDER BY line_id) = 1
)
SELECT ticker, trade_date,
       CASE WHEN older.line_id IS NULL THEN 'added'
            WHEN newer.line_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       older.close_cents AS old_close_cents, newer.close_cents AS new_close_cents,
       older.volume AS old_volume, newer.volume AS new_volume
FROM (SELECT * FROM bars WHERE age = 2) AS older
FULL JOIN (SELECT * FROM bars WHERE age = 1) AS newer USING (ticker, trade_date)
WHERE older.bar IS DISTINCT FROM newer.bar
