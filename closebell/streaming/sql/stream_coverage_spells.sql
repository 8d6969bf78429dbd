-- Each ticker's runs of priced deliveries with no silence over 96 hours.
WITH silences AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at)
                           + INTERVAL 96 HOUR AS after_silence
    FROM (
        SELECT DISTINCT delivery_id, ticker, fetched_at FROM price_feed WHERE isfinite(close_cents)
    )
), spells AS (
    SELECT *, count(*) FILTER (after_silence)
              OVER (PARTITION BY ticker ORDER BY fetched_at) AS spell_no
    FROM silences
)
SELECT ticker, min(fetched_at) AS spell_start, max(fetched_at) AS spell_end,
       count(*) AS delivery_count
FROM spells
GROUP BY ticker, spell_no
