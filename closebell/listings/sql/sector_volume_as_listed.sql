-- Each day's volume by the sector that a company had on that day.
WITH placed AS (
    SELECT trade_date, volume, companies.sector AS fixed_sector,
           CASE WHEN notice_kind IS NULL THEN companies.sector
                WHEN notice_kind = 'set' THEN notice.sector END AS sector
    FROM daily_prices AS price
    ASOF LEFT JOIN $notices_in_force AS notice
        ON notice.ticker = price.ticker AND trade_date >= effective_date
    LEFT JOIN companies ON companies.ticker = price.ticker
)
SELECT sector, trade_date, count(*) AS company_count, sum(volume)::BIGINT AS total_volume,
       count(*) FILTER (sector IS DISTINCT FROM fixed_sector) AS moved_count
FROM placed
WHERE sector IS NOT NULL
GROUP BY sector, trade_date
