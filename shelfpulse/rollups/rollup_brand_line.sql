-- Quantity sold per brand and line.
SELECT brand, line, sum(qty)::bigint AS qty
FROM sale_records
GROUP BY ALL
ORDER BY qty DESC NULLS LAST, brand NULLS FIRST, line NULLS FIRST
