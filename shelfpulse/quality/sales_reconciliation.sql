-- Each month's loaded quantity, split into reloads, superseded files, copies and what stands.
WITH superseded AS (
    SELECT file_id
    FROM sale_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) > 1
),
marked AS (
    SELECT *, CASE WHEN loaded_at < max(loaded_at) OVER (PARTITION BY file_id) THEN 'reloaded'
                   WHEN file_id IN (SELECT file_id FROM superseded) THEN 'superseded' END AS void
    FROM sale_records
),
contents AS (
    SELECT file_id,
           list_sort(list(json_array(brand_id, brand, line_id, line, sold_at, qty)::text)) AS content
    FROM marked
    WHERE void IS NULL
    GROUP BY file_id
),
copies AS (SELECT file_id FROM contents QUALIFY file_id > min(file_id) OVER (PARTITION BY content)),
fated AS (
    SELECT sold_at, coalesce(qty, 0) AS qty,
           coalesce(void, if(file_id IN (SELECT file_id FROM copies), 'copied', 'standing')) AS fate
    FROM marked
)
SELECT year(sold_at)::int AS year, month(sold_at)::int AS month, sum(qty)::bigint AS loaded_qty,
       sum(if(fate = 'reloaded', qty, 0))::bigint AS reloaded_qty,
       sum(if(fate = 'superseded', qty, 0))::bigint AS superseded_qty,
       sum(if(fate = 'copied', qty, 0))::bigint AS copied_qty,
       sum(if(fate = 'standing', qty, 0))::bigint AS standing_qty
FROM fated
GROUP BY ALL
