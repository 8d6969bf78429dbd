-- The least-squares line of each ticker's returns on the market's.
WITH pairs AS (
    SELECT *, avg(day_return) OVER (PARTITION BY trade_date) AS market FROM $plausible_returns
), fitted AS (
    SELECT ticker, count(*) AS return_count,
           min(day_return) < max(day_return) AND min(market) < max(market) AS both_vary,
           regr_slope(day_return, market) AS slope, regr_intercept(day_return, market) AS intercept,
           regr_r2(day_return, market) AS fit
    FROM pairs
    GROUP BY ticker
)
SELECT ticker, return_count, CASE WHEN both_vary THEN slope END AS beta,
       CASE WHEN both_vary THEN intercept END AS alpha,
       CASE WHEN both_vary THEN fit END AS r_squared
FROM fitted
WHERE return_count >= 60
