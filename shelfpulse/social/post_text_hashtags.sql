-- The tags in each long text, and whether the post lists them.
WITH written AS (
    SELECT post_id,
           unnest(regexp_extract_all(full_text, '(?:^|[ \t\r\n])#([\pL\pM\p{Nd}_]+)', 1)) AS hashtag
    FROM (SELECT DISTINCT * FROM post_details)
),
counted AS (SELECT post_id, lower(hashtag) AS tag, count(*) AS uses FROM written GROUP BY ALL)
SELECT post_id, tag, uses,
       list_contains([lower(entry.text) FOR entry IN entities.hashtags], tag) IS TRUE AS listed
FROM counted JOIN (SELECT DISTINCT * FROM posts) USING (post_id)
