-- Tags connected through frequent joint use.
WITH RECURSIVE uses AS (
    SELECT DISTINCT post_id, created_at, author.verified, lower(hashtag.text) AS tag
    FROM (SELECT *, unnest(entities.hashtags) AS hashtag FROM posts)
    WHERE hashtag.text IS NOT NULL
),
counts AS (SELECT tag, count(*) AS post_count FROM uses GROUP BY tag),
counted_uses AS (SELECT * FROM uses JOIN counts USING (tag)),
links AS (
    SELECT a.tag, b.tag AS other
    FROM counted_uses a JOIN counted_uses b ON a.post_id = b.post_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.post_count, b.post_count
    HAVING count(*) >= 3 AND 10 * count(*) >= a.post_count + b.post_count - count(*)
),
reached(tag, other) AS (
    SELECT tag, tag FROM links
    UNION
    SELECT r.tag, l.other FROM reached r JOIN links l ON l.tag = r.other
),
members AS (SELECT tag, min(other) AS group_tag FROM reached GROUP BY tag)
SELECT tag, group_tag, count(*) OVER (PARTITION BY group_tag) AS group_size, post_count
FROM members JOIN counts USING (tag)
