-- The returns that the variance forecast scores, with their square and the figure to beat.
SELECT ticker, trade_date, day_return * day_return AS squared_return,
       greatest(avg(squared_return) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 1e-6)
           AS baseline
FROM $plausible_returns
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY row_number() OVER series > 30 AND trade_date >= DATE '2025-01-01'
