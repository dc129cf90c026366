-- Brand and line totals before and after the sales loaded from July 2019.
SELECT brand, line,
       (sum(qty) FILTER (loaded_at < TIMESTAMP '2019-07-01'))::bigint AS qty_before,
       sum(qty)::bigint AS qty,
       CASE WHEN max(loaded_at) < TIMESTAMP '2019-07-01' THEN 'kept'
            WHEN min(loaded_at) < TIMESTAMP '2019-07-01' THEN 'updated'
            ELSE 'inserted' END AS action
FROM sale_records
GROUP BY brand, line
