-- One row per hashtag that a post lists.
WITH listed AS (
    SELECT post_id, created_at, unnest(entities.hashtags) AS entry,
           generate_subscripts(entities.hashtags, 1) AS place
    FROM (SELECT DISTINCT * FROM posts)
)
SELECT post_id, (place - 1)::int AS position, entry.text AS hashtag, lower(entry.text) AS tag,
       created_at
FROM listed
WHERE entry.text IS NOT NULL
