-- The brand and month roll-up, marking the months touched from December 2019.
WITH totals AS (
    SELECT brand, year(sold_at)::int AS year, month(sold_at)::int AS month, sum(qty)::bigint AS qty,
           max(loaded_at) AS last_loaded
    FROM sale_records
    GROUP BY ALL
)
SELECT brand, year, month, qty,
       max(last_loaded) OVER (PARTITION BY year, month) >= TIMESTAMP '2019-12-01' AS refreshed
FROM totals
