-- The three best-selling lines of every month.
WITH totals AS (
    SELECT line, year(sold_at)::int AS year, month(sold_at)::int AS month, sum(qty)::bigint AS qty
    FROM sale_records
    WHERE line IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY qty DESC, line)::int AS rank,
       line, qty
FROM totals
WHERE qty IS NOT NULL
QUALIFY rank <= 3
