-- The best-selling line of December 2019.
SELECT line, 2019 AS year, 12 AS month, sum(qty)::bigint AS qty
FROM sale_records
WHERE line IS NOT NULL AND qty IS NOT NULL AND year(sold_at) = 2019 AND month(sold_at) = 12
GROUP BY line
ORDER BY sum(qty) DESC, line
LIMIT 1
