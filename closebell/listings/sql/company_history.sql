-- Each ticker's unbroken periods with one name and sector.
WITH states AS (
    SELECT *, lead(since) OVER in_time AS until,
           row_number() OVER in_time - row_number() OVER (
               PARTITION BY ticker, notice_kind, company_name, sector ORDER BY since NULLS FIRST
           ) AS run_no
    FROM (
        SELECT ticker, company_name, sector, notice_kind, effective_date AS since
        FROM $notices_in_force
        UNION ALL
        SELECT *, 'set', NULL FROM companies
    )
    WINDOW in_time AS (PARTITION BY ticker ORDER BY since NULLS FIRST)
), periods AS (
    SELECT ticker, company_name, sector,
           CASE WHEN count(since) = count(*) THEN min(since) END AS valid_from,
           CASE WHEN count(until) = count(*) THEN max(until) END AS valid_to
    FROM states
    WHERE notice_kind = 'set'
    GROUP BY ticker, company_name, sector, run_no
)
SELECT ticker,
       row_number() OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)::INTEGER
           AS version_no,
       company_name, sector, valid_from, valid_to
FROM periods
