-- Every post once, with its long text.
SELECT post_id, author.name AS user_name, author.location AS user_location,
       author.verified AS user_verified, created_at AS date, full_text AS text,
       source_app AS source, fetched_at IS NOT NULL AS has_detail
FROM (SELECT DISTINCT * FROM posts) LEFT JOIN (SELECT DISTINCT * FROM post_details) details USING (post_id)
