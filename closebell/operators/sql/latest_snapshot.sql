-- The typed rows of the most recently modified snapshot.
SELECT file_name, line.* EXCLUDE (file_id, malformed)
FROM $read_snapshots AS line JOIN $newest_file USING (file_id)
