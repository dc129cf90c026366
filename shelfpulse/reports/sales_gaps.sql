-- Runs of at least 14 days without selling between two selling days.
WITH days AS (
    SELECT DISTINCT brand_id, line_id, sold_at::date AS day
    FROM sale_records
    WHERE brand_id IS NOT NULL AND line_id IS NOT NULL AND sold_at IS NOT NULL AND qty > 0
)
SELECT brand_id, line_id, day + 1 AS gap_start,
       lead(day) OVER (PARTITION BY brand_id, line_id ORDER BY day) - 1 AS gap_end,
       (gap_end - gap_start + 1)::int AS gap_days
FROM days
QUALIFY gap_days >= 14
