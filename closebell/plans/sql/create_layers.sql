-- The three tables' columns, and their sizes once only the raw history is stored.
WITH declared(table_name, definitions, row_count) AS (
    SELECT 'raw.daily_prices',
           ['id bigint', 'ticker string', 'trade_date date', 'open_cents decimal(12,2)',
            'high_cents decimal(12,2)', 'low_cents decimal(12,2)', 'close_cents decimal(12,2)',
            'volume bigint', 'dividends decimal(10,4)', 'stock_splits decimal(10,4)',
            'ingested_at timestamp_ntz'],
           (SELECT count(*) FROM daily_prices)
    UNION ALL
    SELECT 'analytics.company_daily',
           ['id bigint', 'ticker string', 'company_name string', 'sector string',
            'trade_date date', 'open_rands decimal(12,2)', 'high_rands decimal(12,2)',
            'low_rands decimal(12,2)', 'close_rands decimal(12,2)', 'volume bigint',
            'daily_return_pct decimal(8,4)', 'ma_7_day decimal(12,2)', 'ma_30_day decimal(12,2)'],
           0
    UNION ALL
    SELECT 'analytics.sector_daily',
           ['id bigint', 'sector string', 'trade_date date', 'avg_daily_return_pct decimal(8,4)',
            'total_volume bigint', 'company_count int'],
           0
)
SELECT table_name,
       generate_subscripts(definitions, 1)::INTEGER AS column_no,
       split_part(unnest(definitions), ' ', 1) AS column_name,
       split_part(unnest(definitions), ' ', 2) AS data_type,
       row_count
FROM declared
