-- The last usable notice of each ticker and date, marking each ticker's very last.
SELECT *, effective_date = max(effective_date) OVER (PARTITION BY ticker) AS is_last
FROM company_notices
WHERE ticker IS NOT NULL AND effective_date IS NOT NULL AND notice_kind IN ('set', 'drop')
QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY notice_id DESC) = 1
