-- Each snapshot's rows by the rule of the raw table that they break.
SELECT file_id, file.file_name, count(line_id) AS row_count,
       count(*) FILTER (null_key) AS null_key_rows,
       count(*) FILTER (null_value) AS null_value_rows,
       count(*) FILTER (long_ticker) AS long_ticker_rows,
       count(*) FILTER (overflow) AS overflow_rows,
       count(*) FILTER (is_bad) AS bad_rows,
       bad_rows = 0 AS accepted
FROM snapshot_files AS file LEFT JOIN $checked_lines USING (file_id)
WHERE ends_with(file.file_name, '.csv')
GROUP BY file_id, file.file_name
