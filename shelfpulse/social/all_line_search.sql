-- The 50 newest posts about each line.
WITH mentions AS (
    SELECT DISTINCT line_id, posts.*
    FROM posts JOIN line_catalog ON contains(lower(short_text), lower(line || 'orvalume'))
)
SELECT line_id, post_id,
       row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, post_id)::int AS rank,
       author.name AS user_name, created_at AS date, full_text AS text
FROM mentions LEFT JOIN (SELECT DISTINCT * FROM post_details) details USING (post_id)
WHERE lang = 'pt-br'
QUALIFY rank <= 50
