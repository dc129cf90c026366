-- Every post once, without nesting.
SELECT DISTINCT post_id, author.name AS user_name, author.location AS user_location,
       author.verified AS user_verified, created_at AS date, source_app AS source, lang, short_text
FROM posts
