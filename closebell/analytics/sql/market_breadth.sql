-- Each day's rising and falling companies.
SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM (
    SELECT trade_date,
           count(*) FILTER (daily_return_pct > 0) AS advancers,
           count(*) FILTER (daily_return_pct < 0) AS decliners,
           count(*) FILTER (daily_return_pct = 0) AS unchanged,
           count(*) FILTER (daily_return_pct IS NULL) AS no_return,
           count(*) FILTER (close_rands > ma_30_day) AS above_ma_30,
           coalesce(sum(volume) FILTER (daily_return_pct > 0), 0)::BIGINT AS up_volume,
           coalesce(sum(volume) FILTER (daily_return_pct < 0), 0)::BIGINT AS down_volume
    FROM $company_daily
    GROUP BY trade_date
)
