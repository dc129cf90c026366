-- The sales table after the sale records were loaded once.
SELECT brand_id, brand, line_id, line, sold_at, qty FROM sale_records
