-- The raw table after the feed's newest usable bars are merged into it.
WITH paired AS (
    SELECT ticker, trade_date, stored.bar AS stored_bar, fed.bar AS fed_bar,
           CASE WHEN stored.bar IS NULL THEN 'inserted'
                WHEN stored.bar <> fed.bar AND coalesce(ingested_at < fetched_at, true)
                THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM (
        SELECT *, struct_pack(open_cents, high_cents, low_cents, close_cents, volume) AS bar
        FROM daily_prices
    ) AS stored
    FULL JOIN (
        SELECT *, struct_pack(open_cents, high_cents, low_cents, close_cents, volume) AS bar
        FROM $newest_usable_bars
        WHERE length(ticker) <= 20
    ) AS fed USING (ticker, trade_date)
)
SELECT ticker, trade_date,
       unnest(CASE WHEN outcome = 'kept' THEN stored_bar ELSE fed_bar END),
       outcome,
       CASE WHEN outcome = 'updated' THEN stored_bar.close_cents END AS old_close_cents
FROM paired
