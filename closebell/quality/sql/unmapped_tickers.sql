-- The feed's tickers without a company that has both a name and a sector.
SELECT price_feed.ticker,
       CASE WHEN companies.ticker IS NULL THEN 'not_listed'
            WHEN company_name IS NULL THEN 'no_name'
            ELSE 'no_sector' END AS reason,
       count(DISTINCT delivery_id) AS delivery_count,
       min(bar_time)::DATE AS first_date, max(bar_time)::DATE AS last_date
FROM price_feed LEFT JOIN companies ON companies.ticker = price_feed.ticker
WHERE company_name IS NULL OR sector IS NULL
GROUP BY price_feed.ticker, reason
