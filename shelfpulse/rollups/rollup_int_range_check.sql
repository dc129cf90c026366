-- Which roll-ups fit 32-bit quantities, and how many rows each target then holds.
WITH totals AS (
    SELECT 'sales_by_month' AS target, sum(qty)::bigint AS qty
    FROM sale_records GROUP BY year(sold_at), month(sold_at)
    UNION ALL
    SELECT 'sales_by_brand_line', sum(qty)::bigint FROM sale_records GROUP BY brand, line
    UNION ALL
    SELECT 'sales_by_brand_month', sum(qty)::bigint
    FROM sale_records GROUP BY brand, year(sold_at), month(sold_at)
    UNION ALL
    SELECT 'sales_by_line_month', sum(qty)::bigint
    FROM sale_records GROUP BY line, year(sold_at), month(sold_at)
),
targets(target) AS (
    VALUES ('sales_by_month'), ('sales_by_brand_line'), ('sales_by_brand_month'),
           ('sales_by_line_month')
)
SELECT target, count(totals.target) AS group_count,
       count(*) FILTER (qty NOT BETWEEN -2147483648 AND 2147483647) AS out_of_range,
       min(qty) AS min_qty, max(qty) AS max_qty,
       CASE WHEN out_of_range = 0 THEN group_count ELSE 0 END AS stored_rows
FROM targets LEFT JOIN totals USING (target)
GROUP BY target
