-- Least squares of daily quantity on time and on the posts of the day before.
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
),
points AS (
    SELECT a.line_id, a.day - DATE '2017-01-02' AS t, b.post_count AS x, a.qty AS y
    FROM daily a JOIN daily b ON b.line_id = a.line_id AND b.day = a.day - 1
),
-- The part of the posts that time does not explain gives their coefficient by itself.
unexplained AS (
    SELECT *, x - regr_intercept(x, t) OVER line - regr_slope(x, t) OVER line * t AS own_x
    FROM points WINDOW line AS (PARTITION BY line_id)
),
effects AS (
    SELECT line_id, CASE WHEN max(abs(own_x)) > 1e-6 THEN regr_slope(y, own_x) END AS per_post
    FROM unexplained GROUP BY line_id
)
SELECT line_id, sum(x)::bigint AS post_count, regr_intercept(y - per_post * x, t) AS intercept,
       regr_slope(y - per_post * x, t) AS per_day, per_post
FROM points JOIN effects USING (line_id)
GROUP BY line_id, per_post
