-- Each brand's share of and rank in a line's year.
WITH totals AS (
    SELECT line, year(sold_at)::int AS year, brand, sum(qty)::bigint AS qty
    FROM sale_records
    WHERE line IS NOT NULL AND brand IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, qty / sum(qty) OVER (PARTITION BY line, year) AS share,
       rank() OVER (PARTITION BY line, year ORDER BY qty DESC)::int AS rank
FROM totals
WHERE qty > 0
