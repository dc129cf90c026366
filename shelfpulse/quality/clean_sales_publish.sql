-- The sale records that stand and are complete, under the names of the master lists.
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
copies AS (SELECT file_id FROM contents QUALIFY file_id > min(file_id) OVER (PARTITION BY content))
SELECT s.brand_id, coalesce(b.brand, s.brand) AS brand, s.line_id, coalesce(l.line, s.line) AS line,
       sold_at, qty, file_id, loaded_at
FROM marked s
LEFT JOIN brand_catalog b USING (brand_id)
LEFT JOIN line_catalog l USING (line_id)
WHERE void IS NULL AND file_id NOT IN (SELECT file_id FROM copies)
  AND sold_at::date <= loaded_at::date AND qty IS NOT NULL
