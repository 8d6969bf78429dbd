-- Each ticker-day's first delivery with over three times the mean volume of the 30 days before.
WITH usual AS (
    SELECT fed.ticker, fed.trade_date, sum(volume) AS total, count(*) AS days
    FROM (SELECT DISTINCT ticker, bar_time::DATE AS trade_date FROM price_feed) AS fed
    JOIN daily_prices AS stored
        ON stored.ticker = fed.ticker
       AND stored.trade_date BETWEEN fed.trade_date - 30 AND fed.trade_date - 1
    GROUP BY fed.ticker, fed.trade_date
)
SELECT ticker, trade_date, delivery_id, fetched_at, volume, total / days AS mean_volume
FROM $finite_deliveries JOIN usual USING (ticker, trade_date)
WHERE total > 0 AND volume::HUGEINT * days > 3 * total
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at, delivery_id) = 1
