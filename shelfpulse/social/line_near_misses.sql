-- Per line, the posts that name it exactly and those that do so but for accents and spaces.
WITH named AS (
    SELECT DISTINCT line_id, post_id,
           contains(lower(short_text), lower(line || 'orvalume')) AS is_exact
    FROM (SELECT *, replace(strip_accents(lower(short_text)), ' ', '') AS loose_text FROM posts)
    JOIN (SELECT *, replace(strip_accents(lower(line)), ' ', '') AS loose_line FROM line_catalog)
      ON contains(loose_text, loose_line || 'orvalume')
)
SELECT line_id, count(*) FILTER (is_exact) AS found_posts,
       count(*) FILTER (NOT is_exact) AS missed_posts, avg(is_exact::int) AS recall
FROM named
GROUP BY line_id
