-- A rebuilt sector table holds exactly the computed rows.
SELECT * FROM $sector_daily
