-- The company list after all notices.
WITH deciding AS (SELECT * FROM $notices_in_force WHERE is_last)
SELECT ticker, company_name, sector, notice_id FROM deciding WHERE notice_kind = 'set'
UNION ALL
SELECT *, NULL FROM companies WHERE ticker NOT IN (SELECT ticker FROM deciding)
