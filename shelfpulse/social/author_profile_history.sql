-- Runs of an author's posts that show the same profile.
WITH seen AS (
    SELECT *, author IS DISTINCT FROM lag(author) OVER in_order AS is_change
    FROM (SELECT DISTINCT * FROM posts WHERE author_id IS NOT NULL AND author IS NOT NULL)
    WINDOW in_order AS (PARTITION BY author_id ORDER BY created_at, post_id)
),
numbered AS (
    SELECT *, (sum(is_change::int) OVER in_order)::int AS version
    FROM seen
    WINDOW in_order AS (PARTITION BY author_id ORDER BY created_at, post_id)
),
versions AS (
    SELECT author_id, version, author, min(created_at) AS valid_from, count(*) AS post_count
    FROM numbered GROUP BY ALL
)
SELECT author_id, version, author.name AS user_name, author.location AS user_location,
       author.verified AS user_verified, valid_from,
       lead(valid_from) OVER (PARTITION BY author_id ORDER BY version) AS valid_to, post_count
FROM versions
