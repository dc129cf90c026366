-- The brand catalog with the brands that only the sales know.
WITH sold AS (
    SELECT brand_id, max(sold_at) AS last_sold_at,
           first(brand ORDER BY sold_at DESC NULLS LAST, brand) FILTER (brand <> '') AS latest_name
    FROM sale_records
    WHERE brand_id IS NOT NULL
    GROUP BY brand_id
)
SELECT brand_id, coalesce(c.brand, latest_name) AS brand, c.brand IS NULL AS is_new, last_sold_at
FROM brand_catalog c FULL JOIN sold USING (brand_id)
