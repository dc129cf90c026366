-- Quantity sold per line, year and month.
SELECT line, year(sold_at)::int AS year, month(sold_at)::int AS month, sum(qty)::bigint AS qty
FROM sale_records
GROUP BY ALL
ORDER BY line NULLS FIRST, year NULLS FIRST, month
