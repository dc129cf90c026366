-- Sales and returns of more than ten times their line's median size.
WITH sized AS (
    SELECT *, abs(qty) AS size, quantile_disc(abs(qty), 0.5) OVER (PARTITION BY line_id) AS usual_size
    FROM sale_records
    WHERE line_id IS NOT NULL AND qty <> 0
)
SELECT brand_id, line_id, size, usual_size, count(*) FILTER (qty > 0) AS entered,
       count(*) FILTER (qty < 0) AS taken_back, sum(qty)::bigint AS open_qty,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       CASE WHEN size / usual_size >= 100000 THEN 'product_code'
            WHEN size / usual_size >= 1000 THEN 'doubtful' ELSE 'bulk_order' END AS severity
FROM sized
WHERE size > 10 * usual_size
GROUP BY ALL
