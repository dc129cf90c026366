-- Totals by brand and line, ignoring case, accents and trailing spaces.
SELECT min(s.brand) AS brand, min(s.line) AS line, count(*) AS row_count, sum(qty)::bigint AS qty
FROM sale_records s
GROUP BY rtrim(lower(strip_accents(s.brand)), ' '), rtrim(lower(strip_accents(s.line)), ' ')
