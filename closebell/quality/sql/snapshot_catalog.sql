-- Every file with its stamp and coverage.
SELECT file_id, file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN NULL
            WHEN starts_with(file_name, 'prices_') THEN file_name[8:-5]
            ELSE 'processed' END AS stamp,
       file_id IN (SELECT file_id FROM $newest_file) AS is_newest,
       count(line_id) AS line_count, count(DISTINCT ticker) AS ticker_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM snapshot_files
LEFT JOIN snapshot_lines USING (file_id)
LEFT JOIN $read_snapshots USING (file_id, line_id)
GROUP BY file_id, file_name
