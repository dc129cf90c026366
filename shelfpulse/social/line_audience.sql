-- Posts and authors per line by location, verified status and app.
WITH mentions AS (
    SELECT DISTINCT line_id, posts.*
    FROM posts JOIN line_catalog ON contains(lower(short_text), lower(line || 'orvalume'))
),
facets(line_id, author_id, facet, facet_value) AS (
    SELECT line_id, author_id, 'location', nullif(trim(lower(author.location), ' '), '') FROM mentions
    UNION ALL
    SELECT line_id, author_id, 'verified', author.verified::varchar FROM mentions
    UNION ALL
    SELECT line_id, author_id, 'source', source_app FROM mentions
)
SELECT line_id, facet, facet_value, count(*) AS post_count, count(DISTINCT author_id) AS author_count
FROM facets
GROUP BY ALL
