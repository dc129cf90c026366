-- The records of each file's latest load.
SELECT *
FROM sale_records
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY file_id)
