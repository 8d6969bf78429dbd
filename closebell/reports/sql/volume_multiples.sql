-- Each company row's volume against its mean over the 30 days up to and including it.
WITH totals AS (
    SELECT *, sum(volume) OVER month_back AS total, count(*) OVER month_back AS days,
           trade_date = max(trade_date) OVER () AS is_latest
    FROM $company_daily
    WINDOW month_back AS (
        PARTITION BY ticker ORDER BY trade_date RANGE INTERVAL 30 DAY PRECEDING)
)
SELECT trade_date, ticker, company_name, volume AS current_volume,
       round((total * 10 // days)::DECIMAL(30, 0) * 0.1)::BIGINT AS avg_volume_30d,
       round((volume::HUGEINT * days * 1000 // nullif(total, 0))::DECIMAL(30, 0) * 0.001, 2)
           ::DECIMAL(22, 2) AS volume_spike_multiplier,
       volume::HUGEINT * days > total AS is_above_mean, total, is_latest
FROM totals
