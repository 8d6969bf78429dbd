-- The wide downloads in long form, for tracked tickers that have any close in the download.
SELECT * FROM $wide_to_long
WHERE ticker IN (SELECT ticker FROM companies)
QUALIFY count(close_cents) OVER (PARTITION BY download_id, ticker) > 0
