-- Each ticker's most recent positive close on every session.
WITH sessions AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS session_no
    FROM (SELECT DISTINCT trade_date FROM daily_prices)
), prices AS (
    SELECT * FROM daily_prices JOIN sessions USING (trade_date) WHERE close_cents > 0
), wanted AS (
    SELECT ticker, trade_date, session_no
    FROM (SELECT ticker, min(trade_date) AS first_date FROM prices GROUP BY ticker)
    JOIN sessions ON trade_date >= first_date
)
SELECT wanted.ticker, wanted.trade_date, close_cents, prices.trade_date AS price_date,
       (wanted.session_no - prices.session_no)::INTEGER AS age_sessions
FROM wanted ASOF JOIN prices
    ON prices.ticker = wanted.ticker AND wanted.trade_date >= prices.trade_date
