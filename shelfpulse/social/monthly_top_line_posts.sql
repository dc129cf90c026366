-- Each month's 50 newest posts about its best-selling line.
WITH totals AS (
    SELECT line, year(sold_at)::int AS year, month(sold_at)::int AS month, sum(qty)::bigint AS qty
    FROM sale_records
    WHERE line IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
),
best AS (
    SELECT * FROM totals WHERE qty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY qty DESC, line) = 1
),
hits AS (
    SELECT DISTINCT *
    FROM posts JOIN best ON year = year(created_at) AND month = month(created_at)
    WHERE lang = 'pt-br' AND contains(lower(short_text), lower(line || 'orvalume'))
)
SELECT post_id, year, month, line, qty,
       row_number() OVER (PARTITION BY year, month ORDER BY created_at DESC, post_id)::int AS rank,
       full_text AS text
FROM hits LEFT JOIN (SELECT DISTINCT * FROM post_details) details USING (post_id)
QUALIFY rank <= 50
