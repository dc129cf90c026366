-- The ten tags carried by most posts about each line.
WITH mentions AS (
    SELECT DISTINCT line_id, posts.*
    FROM posts JOIN line_catalog ON contains(lower(short_text), lower(line || 'orvalume'))
),
uses AS (
    SELECT DISTINCT post_id, created_at, author.verified, lower(hashtag.text) AS tag
    FROM (SELECT *, unnest(entities.hashtags) AS hashtag FROM posts)
    WHERE hashtag.text IS NOT NULL
),
totals AS (SELECT line_id, count(*) AS total FROM mentions GROUP BY line_id)
SELECT line_id, tag, row_number() OVER (PARTITION BY line_id ORDER BY count(*) DESC, tag)::int AS rank,
       count(*) AS post_count, count(*) / total AS share
FROM mentions JOIN uses USING (post_id) JOIN totals USING (line_id)
GROUP BY line_id, tag, total
QUALIFY rank <= 10
