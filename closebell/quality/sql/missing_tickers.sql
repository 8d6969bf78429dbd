-- The tracked companies without a finite close anywhere in the feed.
SELECT ticker, company_name,
       CASE WHEN count(delivery_id) = 0 THEN 'absent' ELSE 'no_close' END AS reason,
       count(DISTINCT delivery_id) AS delivery_count,
       (SELECT max(trade_date) FROM daily_prices WHERE daily_prices.ticker = companies.ticker)
           AS last_stored_date
FROM companies LEFT JOIN $finite_deliveries USING (ticker)
GROUP BY ticker, company_name
HAVING count(close_cents) = 0
