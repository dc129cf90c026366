-- Brand ids connected through shared names.
WITH RECURSIVE names AS (
    SELECT DISTINCT brand_id, nullif(trim(lower(brand), ' '), '') AS name
    FROM sale_records
    WHERE brand_id IS NOT NULL
),
reached(brand_id, other_id) AS (
    SELECT brand_id, brand_id FROM names
    UNION
    SELECT r.brand_id, b.brand_id
    FROM reached r JOIN names a ON a.brand_id = r.other_id JOIN names b ON b.name = a.name
),
members AS (SELECT brand_id, min(other_id) AS group_id FROM reached GROUP BY brand_id),
sold AS (SELECT brand_id, sum(qty) AS qty FROM sale_records GROUP BY brand_id)
SELECT brand_id, group_id, count(*) OVER same AS group_size, (sum(qty) OVER same)::bigint AS group_qty
FROM members JOIN sold USING (brand_id)
WINDOW same AS (PARTITION BY group_id)
