-- Where each ticker's chain of successors ends, walked one link at a time.
WITH RECURSIVE drops AS (
    SELECT ticker, successor_ticker FROM $notices_in_force WHERE is_last AND notice_kind = 'drop'
), links AS (
    SELECT * FROM drops WHERE successor_ticker IS NOT NULL
), walk(ticker, reached, visited) AS (
    SELECT ticker, successor_ticker, [ticker] FROM links
    UNION ALL
    SELECT walk.ticker, links.successor_ticker, list_append(visited, reached)
    FROM walk JOIN links ON links.ticker = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT ticker, reached AS final_ticker, len(visited)::INTEGER AS hops,
       reached IN (SELECT ticker FROM drops) AS final_dropped, reached IS NULL AS in_loop
FROM links
LEFT JOIN (SELECT * FROM walk WHERE reached NOT IN (SELECT ticker FROM links)) USING (ticker)
