-- Quantity per brand and line under the names in the master lists.
SELECT brand_catalog.brand, line_catalog.line, count(*) AS row_count, sum(qty)::bigint AS qty
FROM sale_records LEFT JOIN brand_catalog USING (brand_id) LEFT JOIN line_catalog USING (line_id)
GROUP BY ALL
