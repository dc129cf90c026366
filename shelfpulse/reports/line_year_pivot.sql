-- Quantity per line and year, with one column per month.
SELECT line, year(sold_at)::int AS year,
       (sum(qty) FILTER (month(sold_at) = 1))::bigint AS m01,
       (sum(qty) FILTER (month(sold_at) = 2))::bigint AS m02,
       (sum(qty) FILTER (month(sold_at) = 3))::bigint AS m03,
       (sum(qty) FILTER (month(sold_at) = 4))::bigint AS m04,
       (sum(qty) FILTER (month(sold_at) = 5))::bigint AS m05,
       (sum(qty) FILTER (month(sold_at) = 6))::bigint AS m06,
       (sum(qty) FILTER (month(sold_at) = 7))::bigint AS m07,
       (sum(qty) FILTER (month(sold_at) = 8))::bigint AS m08,
       (sum(qty) FILTER (month(sold_at) = 9))::bigint AS m09,
       (sum(qty) FILTER (month(sold_at) = 10))::bigint AS m10,
       (sum(qty) FILTER (month(sold_at) = 11))::bigint AS m11,
       (sum(qty) FILTER (month(sold_at) = 12))::bigint AS m12,
       sum(qty)::bigint AS total_qty
FROM sale_records
WHERE sold_at IS NOT NULL
GROUP BY ALL
