-- Each ticker's deepest fall from an earlier peak.
WITH prices AS (
    SELECT ticker, trade_date, (close_cents * 100)::HUGEINT AS units,
           max(units) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak
    FROM daily_prices
    WHERE close_cents > 0
), trough AS (
    SELECT * FROM prices
    QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY units * 10000000000000000000000000 // peak, trade_date) = 1
)
SELECT ticker, 100 * (peak - units) / peak AS max_drawdown_pct,
       (SELECT max(trade_date) FROM prices
        WHERE prices.ticker = trough.ticker AND prices.trade_date < trough.trade_date
          AND prices.units = trough.peak AND trough.units < trough.peak) AS peak_date,
       CASE WHEN units < peak THEN trade_date END AS trough_date,
       (SELECT min(trade_date) FROM prices
        WHERE prices.ticker = trough.ticker AND prices.trade_date > trough.trade_date
          AND prices.units >= trough.peak AND trough.units < trough.peak) AS recovery_date
FROM trough
