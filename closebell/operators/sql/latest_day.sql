-- The company rows of the latest trading day.
SELECT * FROM $company_daily QUALIFY trade_date = max(trade_date) OVER ()
