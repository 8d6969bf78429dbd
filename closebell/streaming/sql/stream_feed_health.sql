-- The distinct deliveries of each hour of fetching.
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS delivery_count,
       count(DISTINCT ticker) AS ticker_count,
       count(*) FILTER (volume IS NULL OR open_cents IS NULL OR high_cents IS NULL
                        OR low_cents IS NULL OR close_cents IS NULL) AS incomplete_count,
       count(*) FILTER (fetched_at::DATE > trade_date) AS past_day_count,
       max(fetched_at::DATE - trade_date)::INTEGER AS max_age_days
FROM (SELECT DISTINCT * FROM $finite_deliveries)
GROUP BY hour_start
