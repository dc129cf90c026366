-- Search answers per day and outcome.
WITH answers AS (SELECT page_id, fetched_at, try_cast(body AS json) AS answer FROM search_pages),
lists AS (SELECT *, json_extract(answer, '$.statuses[*]') AS elements FROM answers),
sightings AS (
    SELECT page_id, fetched_at, unnest(elements) AS status,
           (generate_subscripts(elements, 1) - 1)::int AS position
    FROM lists
)
SELECT answers.fetched_at::date AS fetch_date,
       CASE WHEN position IS NOT NULL THEN 'ok'
            WHEN json_type(answer, '$.statuses') = 'ARRAY' THEN 'empty'
            WHEN json_type(answer, '$.errors') = 'ARRAY' THEN 'error'
            ELSE 'unreadable' END AS outcome,
       count(DISTINCT page_id) AS pages, count(position) AS statuses,
       count(DISTINCT status ->> '$.id') AS distinct_posts
FROM answers LEFT JOIN sightings USING (page_id)
GROUP BY ALL
