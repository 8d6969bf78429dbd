-- Each stored bar with each rule of plausibility that it breaks.
SELECT ticker, trade_date, 'price_not_positive' AS rule_name FROM daily_prices
WHERE open_cents <= 0 OR high_cents <= 0 OR low_cents <= 0 OR close_cents <= 0
UNION ALL
SELECT ticker, trade_date, 'high_below_low' FROM daily_prices WHERE high_cents < low_cents
UNION ALL
SELECT ticker, trade_date, 'outside_range' FROM daily_prices
WHERE low_cents <= high_cents
  AND (least(open_cents, close_cents) < low_cents OR greatest(open_cents, close_cents) > high_cents)
UNION ALL
SELECT ticker, trade_date, 'negative_volume' FROM daily_prices WHERE volume < 0
UNION ALL
SELECT ticker, trade_date, 'moved_without_volume' FROM daily_prices
WHERE volume = 0 AND high_cents <> low_cents
