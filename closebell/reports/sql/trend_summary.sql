-- Every company's last 90 days in one row.
SELECT ticker, company_name, count(*) AS row_count, max(trade_date) AS last_date,
       arg_min(close_rands, trade_date) AS first_close,
       arg_max(close_rands, trade_date) AS last_close,
       min(close_rands) AS low_close, max(close_rands) AS high_close,
       100 * (last_close - first_close)::DOUBLE / nullif(first_close, 0) AS change_pct,
       CASE WHEN count(*) > 1
            THEN regr_slope(close_rands, trade_date - DATE '2025-01-01') END AS slope_per_day,
       count(*) FILTER (close_rands > ma_30_day) AS rows_above_ma_30
FROM (SELECT * FROM $company_daily QUALIFY max(trade_date) OVER () - trade_date <= 90)
GROUP BY ticker, company_name
