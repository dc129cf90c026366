-- The correlation of daily posts with the sales up to a week later.
WITH mentions AS (
    SELECT DISTINCT line_id, posts.*
    FROM posts JOIN line_catalog ON contains(lower(short_text), lower(line || 'orvalume'))
),
talk AS (SELECT line_id, created_at::date AS day, count(*) AS post_count FROM mentions GROUP BY ALL),
sold AS (SELECT line_id, sold_at::date AS day, sum(qty) AS qty FROM sale_records GROUP BY ALL),
calendar AS (
    SELECT line_id, unnest(range(DATE '2017-01-01', DATE '2020-01-01', INTERVAL 1 DAY))::date AS day
    FROM line_catalog
),
daily AS (
    SELECT line_id, day, coalesce(post_count, 0) AS post_count, coalesce(qty, 0) AS qty
    FROM calendar LEFT JOIN talk USING (line_id, day) LEFT JOIN sold USING (line_id, day)
)
SELECT a.line_id, lag_days, count(*)::int AS day_count,
       CASE WHEN count(DISTINCT a.post_count) > 1 AND count(DISTINCT b.qty) > 1
            THEN corr(a.post_count, b.qty) END AS correlation
FROM (SELECT *, unnest(range(8))::int AS lag_days FROM daily) a
JOIN daily b ON b.line_id = a.line_id AND b.day = a.day + lag_days
GROUP BY ALL
