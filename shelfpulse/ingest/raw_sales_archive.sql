-- What an archive of all sale records holds for each month.
SELECT year(sold_at)::int AS year, month(sold_at)::int AS month, count(*) AS row_count,
       count(DISTINCT file_id) AS file_count, sum(qty)::bigint AS qty,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM sale_records
GROUP BY ALL
