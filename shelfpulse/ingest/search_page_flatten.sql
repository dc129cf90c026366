-- One flat row per status on a complete search answer.
WITH answers AS (SELECT page_id, fetched_at, try_cast(body AS json) AS answer FROM search_pages),
lists AS (SELECT *, json_extract(answer, '$.statuses[*]') AS elements FROM answers),
sightings AS (
    SELECT page_id, fetched_at, unnest(elements) AS status,
           (generate_subscripts(elements, 1) - 1)::int AS position
    FROM lists
)
SELECT page_id, position, (status ->> '$.id')::bigint AS post_id,
       status ->> '$.user.name' AS user_name, status ->> '$.user.location' AS user_location,
       (status ->> '$.user.verified')::boolean AS user_verified,
       timezone('UTC', try_strptime(status ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y')) AS date,
       status ->> '$.text' AS text, status ->> '$.source' AS source, status ->> '$.lang' AS lang,
       CASE WHEN json_type(status, '$.entities.hashtags') = 'ARRAY'
            THEN [(entry ->> '$.text') FOR entry IN json_extract(status, '$.entities.hashtags[*]')]
       END AS hashtags
FROM sightings
