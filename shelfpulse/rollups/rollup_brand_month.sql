-- Quantity sold per brand, year and month.
SELECT brand, year(sold_at)::int AS year, month(sold_at)::int AS month, sum(qty)::bigint AS qty
FROM sale_records
GROUP BY ALL
ORDER BY brand NULLS FIRST, year NULLS FIRST, month
