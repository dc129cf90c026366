-- Quantity sold per year and month.
SELECT year(sold_at)::int AS year, month(sold_at)::int AS month, sum(qty)::bigint AS qty
FROM sale_records
GROUP BY ALL
ORDER BY year NULLS FIRST, month
