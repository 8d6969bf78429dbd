-- The most recently modified snapshot.
SELECT file_id, file_name
FROM snapshot_files
WHERE ends_with(file_name, '.csv')
ORDER BY modified_at DESC, file_name DESC
LIMIT 1
