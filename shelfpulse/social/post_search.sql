-- The 50 newest posts in one language that hold a keyword.
WITH hits AS (
    SELECT DISTINCT * FROM posts WHERE lang = 'pt-br' AND contains(lower(short_text), 'promoção')
)
SELECT post_id, row_number() OVER (ORDER BY created_at DESC, post_id)::int AS rank, created_at,
       short_text
FROM hits
QUALIFY rank <= 50
