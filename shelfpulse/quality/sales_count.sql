-- The number of sale records.
SELECT count(*) AS row_count FROM sale_records
