-- Ids and names in the sales that are not catalog entries.
WITH used(dimension, id, name, catalog_name) AS (
    SELECT 'brand', brand_id, s.brand, c.brand
    FROM sale_records s LEFT JOIN brand_catalog c USING (brand_id)
    UNION ALL
    SELECT 'line', line_id, s.line, c.line
    FROM sale_records s LEFT JOIN line_catalog c USING (line_id)
)
SELECT dimension, id, name,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN catalog_name IS NULL THEN 'unknown_id'
            WHEN name IS NULL OR name = '' THEN 'no_name'
            ELSE 'other_name' END AS problem,
       catalog_name, count(*) AS row_count
FROM used
WHERE (name = catalog_name) IS NOT TRUE
GROUP BY ALL
