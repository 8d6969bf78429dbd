-- The tickers with at least 1.5% of the rows fetched in a month.
SELECT date_trunc('month', fetched_at)::DATE AS month_start, ticker, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows
FROM price_feed
GROUP BY month_start, ticker
QUALIFY estimated_rows >= month_rows * 0.015::DOUBLE
