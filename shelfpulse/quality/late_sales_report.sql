-- Per month of sale, the records that were loaded late.
SELECT year(sold_at)::int AS year, month(sold_at)::int AS month, count(*) AS row_count,
       count(*) FILTER (delay > 7) AS late_rows,
       coalesce(sum(qty) FILTER (delay > 7), 0)::bigint AS late_qty,
       count(*) FILTER (date_trunc('month', loaded_at) > sold_at) AS after_month_rows,
       max(delay)::int AS max_delay
FROM (SELECT *, loaded_at::date - sold_at::date AS delay FROM sale_records)
WHERE sold_at IS NOT NULL
GROUP BY ALL
