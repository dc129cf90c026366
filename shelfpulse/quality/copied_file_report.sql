-- Files whose latest load equals that of a file with a smaller id.
WITH latest AS (
    SELECT *
    FROM sale_records
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY file_id)
),
contents AS (
    SELECT file_id, count(*) AS row_count, sum(qty)::bigint AS qty,
           list_sort(list(json_array(brand_id, brand, line_id, line, sold_at, qty)::varchar)) AS sales
    FROM latest
    GROUP BY file_id
)
SELECT file_id, min(file_id) OVER (PARTITION BY sales) AS original_id, row_count, qty
FROM contents
QUALIFY file_id <> original_id
