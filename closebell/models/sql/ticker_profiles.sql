-- The three figures by which tickers are clustered.
SELECT ticker, stddev_samp(day_return) AS volatility,
       avg(ln(1 + greatest(volume, 0))) AS log_volume, avg(ln(close_cents)) AS log_price
FROM $plausible_returns
GROUP BY ticker
HAVING count(*) >= 60
