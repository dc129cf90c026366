-- One row per post seen in a search answer, with its newest values.
WITH answers AS (SELECT page_id, fetched_at, try_cast(body AS json) AS answer FROM search_pages),
lists AS (SELECT *, json_extract(answer, '$.statuses[*]') AS elements FROM answers),
sightings AS (
    SELECT page_id, fetched_at, unnest(elements) AS status,
           (generate_subscripts(elements, 1) - 1)::int AS position
    FROM lists
),
seen AS (SELECT *, (status ->> '$.id')::bigint AS post_id FROM sightings),
merged AS (
    SELECT post_id, last(status ORDER BY fetched_at, page_id, position) AS newest,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           count(DISTINCT page_id) AS page_count
    FROM seen
    WHERE post_id IS NOT NULL
    GROUP BY post_id
)
SELECT post_id, newest ->> '$.user.name' AS user_name, newest ->> '$.text' AS text,
       (newest ->> '$.favorite_count')::bigint AS favorite_count, first_seen, last_seen, page_count
FROM merged
