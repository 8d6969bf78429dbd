-- Every non-empty snapshot line as typed values, bound by its file's header.
WITH lines AS (
    SELECT line_id, file_id,
           string_split(line_text, ',') AS cells,
           string_split(header_text, ',') AS headings,
           header_text IS NULL OR len(cells) <> len(headings) AS malformed
    FROM snapshot_lines JOIN snapshot_files USING (file_id)
    WHERE line_text <> '' AND ends_with(file_name, '.csv')
), bound AS (
    SELECT *,
           CASE WHEN NOT malformed THEN cells END AS texts,
           [CASE WHEN regexp_full_match(cell, '-?[0-9]{1,15}(\.[0-9]+)?') THEN cell END
            FOR cell IN texts] AS numbers,
           texts[list_position(headings, 'Date')] AS date_text
    FROM lines
)
SELECT line_id, file_id, malformed,
       nullif(texts[list_position(headings, 'ticker')], '') AS ticker,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND NOT starts_with(date_text, '0000')
            THEN try_cast(date_text AS DATE) END AS trade_date,
       numbers[list_position(headings, 'Open')]::DECIMAL(18, 2) AS open_cents,
       numbers[list_position(headings, 'High')]::DECIMAL(18, 2) AS high_cents,
       numbers[list_position(headings, 'Low')]::DECIMAL(18, 2) AS low_cents,
       numbers[list_position(headings, 'Close')]::DECIMAL(18, 2) AS close_cents,
       numbers[list_position(headings, 'Volume')]::DECIMAL(18, 0)::BIGINT AS volume,
       CASE WHEN malformed OR list_contains(headings, 'Dividends')
            THEN numbers[list_position(headings, 'Dividends')]
            ELSE '0' END::DECIMAL(20, 4) AS dividends,
       CASE WHEN malformed OR list_contains(headings, 'Stock Splits')
            THEN numbers[list_position(headings, 'Stock Splits')]
            ELSE '0' END::DECIMAL(20, 4) AS stock_splits
FROM bound
