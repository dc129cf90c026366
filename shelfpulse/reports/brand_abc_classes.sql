-- Brand and line pairs classed by the share of the pairs ahead of them.
WITH pairs AS (
    SELECT brand, line, sum(qty)::bigint AS qty
    FROM sale_records
    WHERE brand IS NOT NULL AND line IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER largest_first AS rank,
       (sum(qty) OVER largest_first)::bigint AS running_qty,
       CASE WHEN 100::hugeint * (running_qty - qty) < 80 * sum(qty) OVER () THEN 'A'
            WHEN 100::hugeint * (running_qty - qty) < 95 * sum(qty) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM pairs
WHERE qty > 0
WINDOW largest_first AS (ORDER BY qty DESC, brand, line)
