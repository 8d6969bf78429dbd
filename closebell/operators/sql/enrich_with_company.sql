-- Every typed snapshot line with its company, if any.
SELECT line.*, company_name, sector
FROM $read_snapshots AS line LEFT JOIN companies ON companies.ticker = line.ticker
