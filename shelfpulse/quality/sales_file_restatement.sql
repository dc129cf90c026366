-- Monthly totals without the records of superseded files.
WITH versions AS (
    SELECT file_id,
           row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) AS age
    FROM sale_files
),
judged AS (
    SELECT *, coalesce(age, 1) = 1 AS stays FROM sale_records LEFT JOIN versions USING (file_id)
)
SELECT year(sold_at)::int AS year, month(sold_at)::int AS month,
       count(*) FILTER (stays) AS row_count, (sum(qty) FILTER (stays))::bigint AS qty,
       count(*) FILTER (NOT stays) AS removed_rows
FROM judged
GROUP BY ALL
HAVING row_count > 0
