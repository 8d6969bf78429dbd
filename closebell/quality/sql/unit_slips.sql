-- Closes that are 50 times off the median of the eleven around them.
WITH compared AS (
    SELECT ticker, trade_date, close_cents,
           median(close_cents::DECIMAL(13, 3)) OVER (
               PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
           ) AS median_cents
    FROM daily_prices
    WHERE close_cents > 0
)
SELECT *,
       CASE WHEN close_cents * 50 <= median_cents THEN 'too_small'
            WHEN close_cents >= median_cents * 50 THEN 'too_large' END AS slip,
       CASE slip WHEN 'too_small' THEN (close_cents * 100)::DECIMAL(16, 4)
                 ELSE (close_cents * 0.01)::DECIMAL(16, 4) END AS repaired_cents
FROM compared
WHERE slip IS NOT NULL
