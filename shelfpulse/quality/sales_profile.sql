-- Nulls, different values and doubtful values per business column.
SELECT * FROM (
    SELECT 'brand_id', count(*), count(*) - count(brand_id), count(DISTINCT brand_id),
           count(*) FILTER (brand_id <= 0)
    FROM sale_records
    UNION ALL
    SELECT 'brand', count(*), count(*) - count(brand), count(DISTINCT brand),
           count(*) FILTER (brand = '' OR brand LIKE ' %' OR brand LIKE '% ')
    FROM sale_records
    UNION ALL
    SELECT 'line_id', count(*), count(*) - count(line_id), count(DISTINCT line_id),
           count(*) FILTER (line_id <= 0)
    FROM sale_records
    UNION ALL
    SELECT 'line', count(*), count(*) - count(line), count(DISTINCT line),
           count(*) FILTER (line = '' OR line LIKE ' %' OR line LIKE '% ')
    FROM sale_records
    UNION ALL
    SELECT 'sold_at', count(*), count(*) - count(sold_at), count(DISTINCT sold_at),
           count(*) FILTER (sold_at > loaded_at)
    FROM sale_records
    UNION ALL
    SELECT 'qty', count(*), count(*) - count(qty), count(DISTINCT qty),
           count(*) FILTER (qty <= 0)
    FROM sale_records
) profile(column_name, row_count, null_count, distinct_count, suspect_count)
