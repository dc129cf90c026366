-- Monthly totals by brand and by line with spellings merged, and each month's best-selling line.
WITH named AS (
    SELECT 'sales_by_brand_month' AS target, brand AS name, sold_at, qty FROM sale_records
    UNION ALL
    SELECT 'sales_by_line_month', line, sold_at, qty FROM sale_records
),
counted AS (SELECT *, count(*) OVER (PARTITION BY target, name) AS records FROM named),
respelled AS (
    SELECT target, sold_at, qty,
           first_value(name) OVER (
               PARTITION BY target, rtrim(lower(strip_accents(name)), ' ') ORDER BY records DESC, name
           ) AS usual
    FROM counted
),
totals AS (
    SELECT target, usual AS name, year(sold_at)::int AS year, month(sold_at)::int AS month,
           sum(qty)::bigint AS qty
    FROM respelled
    GROUP BY ALL
)
SELECT *, target = 'sales_by_line_month' AND name NOT NULL AND year NOT NULL AND qty NOT NULL
          AND 1 = row_number() OVER (
              PARTITION BY target, year, month ORDER BY name IS NULL, qty DESC NULLS LAST, name
          ) AS is_top_line
FROM totals
