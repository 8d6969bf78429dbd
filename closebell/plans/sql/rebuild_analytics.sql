-- A rebuilt company table holds exactly the computed rows.
SELECT * FROM $company_daily
