-- The line and month roll-up as known on each of three days.
SELECT run_date, line, year(sold_at)::int AS year, month(sold_at)::int AS month,
       sum(qty)::bigint AS qty
FROM sale_records
JOIN (VALUES (DATE '2019-12-31'), (DATE '2020-01-01'), (DATE '2020-01-02')) runs(run_date)
  ON loaded_at::date <= run_date
GROUP BY ALL
