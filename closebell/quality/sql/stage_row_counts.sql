-- Each snapshot's rows by what cleaning does with them, and its keys that aren't stored yet.
SELECT file_id, count(line_id) AS rows_read,
       count(*) FILTER (reason = 'malformed') AS rows_malformed,
       count(*) FILTER (reason = 'unmapped') AS rows_unmapped,
       count(*) FILTER (reason IN ('incomplete', 'bad_date')) AS rows_incomplete,
       count(line_id) FILTER (reason IS NULL) AS rows_clean,
       count(DISTINCT (ticker, trade_date))
           FILTER (line_id IS NOT NULL AND reason IS NULL) AS keys_clean,
       count(DISTINCT (ticker, trade_date))
           FILTER (line_id IS NOT NULL AND reason IS NULL AND id IS NULL) AS keys_new
FROM snapshot_files AS file
LEFT JOIN $checked_lines USING (file_id)
LEFT JOIN daily_prices USING (ticker, trade_date)
WHERE ends_with(file.file_name, '.csv')
GROUP BY file_id
