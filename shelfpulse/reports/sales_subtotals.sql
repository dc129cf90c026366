-- Totals by line, year and quarter at four levels.
SELECT ['quarter', 'year', 'line', 'total'][1 + bit_count(grouping(line, year, quarter))] AS level,
       line, year, quarter, count(*) AS row_count, sum(qty)::bigint AS qty
FROM (SELECT *, year(sold_at)::int AS year, quarter(sold_at)::int AS quarter FROM sale_records)
GROUP BY ROLLUP (line, year, quarter)
HAVING count(*) > 0
