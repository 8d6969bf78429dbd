-- The lines that cleaning drops, with their reason and text.
SELECT line_id, file_id, ticker, reason, line_text
FROM $checked_lines JOIN snapshot_lines USING (line_id, file_id)
WHERE reason IS NOT NULL
