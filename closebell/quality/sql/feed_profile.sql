-- The kinds and range of each value column of the feed, per month.
WITH cells AS (
    SELECT date_trunc('month', bar_time)::DATE AS month_start,
           unnest(['open_cents', 'high_cents', 'low_cents', 'close_cents', 'adj_close_cents',
                   'volume', 'dividends', 'stock_splits']) AS field_name,
           unnest([open_cents, high_cents, low_cents, close_cents, adj_close_cents,
                   volume::DOUBLE, dividends, stock_splits]) AS cell
    FROM price_feed
)
SELECT month_start, field_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (isnan(cell)) AS nan_count,
       count(*) FILTER (isinf(cell)) AS infinite_count,
       count(*) FILTER (isfinite(cell) AND cell < 0) AS negative_count,
       count(*) FILTER (cell = 0) AS zero_count,
       count(*) FILTER (isfinite(cell) AND cell > 0) AS positive_count,
       min(cell) FILTER (isfinite(cell)) AS min_value,
       max(cell) FILTER (isfinite(cell)) AS max_value
FROM cells
GROUP BY month_start, field_name
