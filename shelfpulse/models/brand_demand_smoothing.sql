-- Holt's linear smoothing of each brand's months from 2017 to 2019.
WITH RECURSIVE months AS (
    SELECT brand_id, (year(sold_at) - 2017) * 12 + month(sold_at) AS month,
           coalesce(sum(qty), 0)::double AS qty
    FROM sale_records
    WHERE brand_id IS NOT NULL AND year(sold_at) BETWEEN 2017 AND 2019
    GROUP BY ALL
),
smoothed(brand_id, month, month_count, level, trend) AS (
    SELECT brand_id, min(month), 1, arg_min(qty, month), 0::double FROM months GROUP BY brand_id
    UNION ALL
    SELECT s.brand_id, s.month + 1, month_count + 1,
           0.3 * coalesce(qty, 0) + 0.7 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM smoothed s LEFT JOIN months m ON m.brand_id = s.brand_id AND m.month = s.month + 1
    WHERE s.month < 36
)
SELECT brand_id, month_count, level, trend, level + trend AS next_qty
FROM smoothed
WHERE month = 36
