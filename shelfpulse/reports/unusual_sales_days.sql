-- Days more than five median distances from the line's median that month.
WITH days AS (
    SELECT line_id, sold_at::date AS sale_date, date_trunc('month', sold_at) AS month,
           sum(qty)::bigint AS qty
    FROM sale_records
    WHERE line_id IS NOT NULL AND sold_at IS NOT NULL AND qty IS NOT NULL
    GROUP BY ALL
),
medians AS (
    SELECT line_id, month, median(qty::double) AS median_qty
    FROM days GROUP BY ALL HAVING count(*) >= 7
),
spreads AS (
    SELECT line_id, month, median_qty, median(abs(qty - median_qty)) AS spread
    FROM days JOIN medians USING (line_id, month) GROUP BY ALL
)
SELECT line_id, sale_date, qty, median_qty, spread
FROM days JOIN spreads USING (line_id, month)
WHERE spread > 0 AND abs(qty - median_qty) > 5 * spread
