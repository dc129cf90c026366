-- Posts, authors and quantity per line and month.
WITH mentions AS (
    SELECT DISTINCT line_id, posts.*
    FROM posts JOIN line_catalog ON contains(lower(short_text), lower(line || 'orvalume'))
),
events(line_id, happened, post_id, author_id, units) AS (
    SELECT line_id, created_at, post_id, author_id, NULL FROM mentions
    UNION ALL
    SELECT line_id, sold_at, NULL, NULL, qty FROM sale_records SEMI JOIN line_catalog USING (line_id)
)
SELECT line_id, year(happened)::int AS year, month(happened)::int AS month,
       count(post_id) AS post_count, count(DISTINCT author_id) AS author_count,
       coalesce(sum(units), 0)::bigint AS qty,
       CASE WHEN sum(units) > 0 THEN 1000 * count(post_id) / sum(units) END AS posts_per_1000
FROM events
WHERE happened IS NOT NULL
GROUP BY ALL
