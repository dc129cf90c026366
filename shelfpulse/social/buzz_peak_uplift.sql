-- Sales in the weeks before and from each line's most talked-about day of the year.
WITH mentions AS (
    SELECT DISTINCT line_id, posts.*
    FROM posts JOIN line_catalog ON contains(lower(short_text), lower(line || 'orvalume'))
),
talk AS (
    SELECT line_id, year(created_at)::int AS year, created_at::date AS peak_date,
           count(*) AS post_count
    FROM mentions GROUP BY ALL
),
peaks AS (
    SELECT * FROM talk
    QUALIFY row_number() OVER (PARTITION BY line_id, year ORDER BY post_count DESC, peak_date) = 1
),
around AS (
    SELECT peaks.*, sold_at::date - peak_date AS days, qty
    FROM peaks LEFT JOIN sale_records USING (line_id)
)
SELECT line_id, year, peak_date, post_count,
       coalesce(sum(qty) FILTER (days BETWEEN -7 AND -1), 0)::bigint AS qty_before,
       coalesce(sum(qty) FILTER (days BETWEEN 0 AND 6), 0)::bigint AS qty_after,
       CASE WHEN qty_before > 0 THEN qty_after / qty_before - 1 END AS uplift
FROM around
GROUP BY line_id, year, peak_date, post_count
