-- The files that were not first received and then loaded once.
WITH files AS (
    SELECT file_id, file_name, received_at, min(loaded_at) AS first_loaded_at,
           count(DISTINCT loaded_at) AS load_count, count(loaded_at) AS row_count
    FROM sale_files FULL JOIN sale_records USING (file_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN received_at IS NULL THEN 'unregistered'
               WHEN row_count = 0 THEN 'no_rows'
               WHEN first_loaded_at < received_at THEN 'loaded_before_receipt'
               WHEN load_count > 1 THEN 'loaded_again' END AS problem
FROM files
WHERE problem IS NOT NULL
