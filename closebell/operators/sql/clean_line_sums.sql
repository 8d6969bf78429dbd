-- The lines that cleaning keeps, with the sums behind their indicators in hundredths of a cent.
SELECT *,
       lag(units) OVER series AS previous,
       sum(units) OVER (series ROWS 6 PRECEDING) AS sum_7,
       count(*) OVER (series ROWS 6 PRECEDING) AS rows_7,
       sum(units) OVER (series ROWS 29 PRECEDING) AS sum_30,
       count(*) OVER (series ROWS 29 PRECEDING) AS rows_30
FROM (
    SELECT *, (close_cents::DECIMAL(30, 2) * 100)::HUGEINT AS units
    FROM $checked_lines
    WHERE reason IS NULL
)
WINDOW series AS (PARTITION BY file_id, ticker ORDER BY trade_date, line_id)
