-- Each brand's daily quantity with its mean over 7 and 28 calendar days.
WITH days AS (
    SELECT brand_id, sold_at::date AS sale_date, coalesce(sum(qty), 0)::bigint AS qty
    FROM sale_records
    WHERE brand_id IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(qty) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7,
       sum(qty) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS avg_28
FROM days
WINDOW by_day AS (PARTITION BY brand_id ORDER BY sale_date)
