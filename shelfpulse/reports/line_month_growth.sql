-- Each line's month against the month before and the year before.
WITH totals AS (
    SELECT line, year(sold_at)::int AS year, month(sold_at)::int AS month, sum(qty)::bigint AS qty
    FROM sale_records
    WHERE line IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, m.qty AS prev_month_qty, y.qty AS prev_year_qty,
       CASE WHEN m.qty > 0 THEN t.qty / m.qty - 1 END AS month_growth,
       CASE WHEN y.qty > 0 THEN t.qty / y.qty - 1 END AS year_growth
FROM totals t
LEFT JOIN totals m ON m.line = t.line AND m.year * 12 + m.month = t.year * 12 + t.month - 1
LEFT JOIN totals y ON y.line = t.line AND y.year = t.year - 1 AND y.month = t.month
