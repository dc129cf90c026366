-- Each brand's running total in the year and in the year before.
WITH totals AS (
    SELECT brand, year(sold_at)::int AS year, month(sold_at)::int AS month,
           coalesce(sum(qty), 0)::bigint AS qty
    FROM sale_records
    WHERE brand IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT t.brand, t.year, t.month, t.qty,
       (sum(e.qty) FILTER (e.year = t.year))::bigint AS ytd_qty,
       (sum(e.qty) FILTER (e.year = t.year - 1))::bigint AS prev_ytd_qty
FROM totals t JOIN totals e ON e.brand = t.brand AND e.month <= t.month
GROUP BY ALL
