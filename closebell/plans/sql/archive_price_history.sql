-- Control totals of the raw history per month.
SELECT date_trunc('month', trade_date)::DATE AS month_start,
       count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(close_cents)::DECIMAL(22, 2) AS close_total, sum(volume)::BIGINT AS volume_total,
       count(*) - count(dividends) AS null_dividends
FROM daily_prices
GROUP BY month_start
